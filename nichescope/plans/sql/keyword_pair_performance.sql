-- uses: eligible_competitors
WITH attributes AS (
    SELECT if(list_name = 'own_attribute', 'own_strategy', 'mainstream') AS segment, keyword AS attribute,
        unnest((SELECT list(keyword) FROM title_keywords WHERE list_name = 'skill')) AS skill
    FROM title_keywords
    WHERE list_name IN ('own_attribute', 'mainstream_attribute')
)
SELECT segment AS strategy_segment, attribute, skill, kind AS video_type, count(video_id) AS video_count,
    count(DISTINCT channel_id) AS channel_count,
    (1000 * sum(view_count) // count(view_count) * 0.001)::DECIMAL(20, 2) AS avg_view_count
FROM (SELECT *, unnest(['regular', 'shorts']) AS kind FROM attributes)
LEFT JOIN eligible_competitors ON strategy_segment = segment AND video_type = kind
    AND contains(lower(title), attribute) AND contains(lower(title), skill)
GROUP BY segment, attribute, skill, kind
