-- uses: title_keywords
-- The keyword lists that each title of the feed matches, and whether it meets the rule of its segment.
SELECT title, strategy_segment,
    bool_or(list_name = 'own_attribute') IS TRUE AS names_own,
    bool_or(list_name = 'mainstream_attribute') IS TRUE AS names_mainstream,
    bool_or(list_name = 'skill') IS TRUE AS names_skill,
    bool_or(list_name = 'exclude') IS TRUE AS blocked,
    bool_or(list_name = 'genre') IS TRUE AS names_genre,
    bool_or(list_name = 'footage') IS TRUE AS names_footage,
    names_skill AND CASE strategy_segment
        WHEN 'own_strategy' THEN names_own WHEN 'mainstream' THEN names_mainstream ELSE false
    END AS on_rule
FROM competitor_raw LEFT JOIN title_keywords ON contains(lower(title), keyword)
GROUP BY title, strategy_segment
