-- uses: matched_competitors
WITH missed AS (
    SELECT *, count(*) OVER (PARTITION BY strategy_segment) AS missed_titles
    FROM matched_competitors
    WHERE strategy_segment IN ('own_strategy', 'mainstream') AND NOT on_rule
)
SELECT strategy_segment, term, missed_titles, count(DISTINCT video_id) AS title_count
FROM (SELECT *, unnest(regexp_extract_all(lower(title), '[^\pZ\t-\r\x85]+')) AS term FROM missed)
WHERE term NOT IN (SELECT keyword FROM title_keywords)
GROUP BY ALL
HAVING 100 * title_count >= missed_titles
