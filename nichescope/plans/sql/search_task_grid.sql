-- uses: plan_keywords
WITH spelled AS (
    SELECT plan_id,
        if(attribute.list_name = 'own_attributes', 'own_strategy', 'mainstream') AS strategy_segment,
        topic || ' ' || attribute.keyword || ' ' || skill.keyword AS search_query,
        (attribute.list_name <> 'own_attributes', attribute.word_no, skill.word_no) AS place,
        unnest((SELECT list(publish_periods) FROM publish_periods), recursive := true)
    FROM collection_plans
    JOIN plan_keywords AS attribute USING (plan_id)
    JOIN plan_keywords AS skill USING (plan_id)
    WHERE topic IS NOT NULL AND attribute.list_name LIKE '%attributes' AND skill.list_name = 'skill_keywords'
)
SELECT plan_id, strategy_segment || '|' || search_query || '|' || period_name AS task_key,
    row_number() OVER (PARTITION BY plan_id ORDER BY min(place), first_day, period_name) AS task_seq,
    strategy_segment, search_query, period_name, first_day, last_day
FROM spelled
GROUP BY plan_id, strategy_segment, search_query, period_name, first_day, last_day
