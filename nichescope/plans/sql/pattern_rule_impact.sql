-- uses: eligible_competitors
WITH fitting AS (
    SELECT video_id, strategy_segment
    FROM clean_competitor JOIN title_keywords ON lower(title) LIKE '%' || keyword || '%' ESCAPE '\'
    WHERE duration_seconds <= 600
    GROUP BY ALL
    HAVING bool_or(list_name = 'skill') AND NOT bool_or(list_name = 'exclude') AND bool_or(
        (strategy_segment, list_name) IN (('own_strategy', 'own_attribute'), ('mainstream', 'mainstream_attribute')))
), selected AS (
    SELECT *, if(duration_seconds <= 60, 'shorts', 'regular') AS video_type
    FROM clean_competitor SEMI JOIN fitting USING (video_id, strategy_segment)
)
SELECT strategy_segment, video_type,
    (1000 * sum(view_count) // count(view_count) * 0.001)::DECIMAL(20, 2) AS avg_view_count,
    (1000 * sum(like_count) // count(like_count) * 0.001)::DECIMAL(20, 2) AS avg_like_count,
    (1000 * sum(comment_count) // count(comment_count) * 0.001)::DECIMAL(20, 2) AS avg_comment_count,
    (1000 * sum(duration_seconds) // count(duration_seconds) * 0.001)::DECIMAL(20, 2) AS avg_duration_seconds,
    count(duration_seconds) AS video_count,
    (1000 * sum(channel_subscriber_count) // count(channel_subscriber_count) * 0.001)::DECIMAL(20, 2)
        AS avg_channel_subscriber_count,
    count(*) - count(literal) AS entered_count,
    count(*) - count(duration_seconds) AS left_count
FROM selected
FULL JOIN (SELECT video_id, strategy_segment, video_type, true AS literal FROM eligible_competitors)
    USING (video_id, strategy_segment, video_type)
GROUP BY ALL
