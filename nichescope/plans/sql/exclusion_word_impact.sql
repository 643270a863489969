-- uses: matched_competitors
WITH blocks AS (
    SELECT keyword, video_id, view_count, count(video_id) OVER (PARTITION BY video_id, strategy_segment) = 1 AS sole
    FROM (FROM title_keywords WHERE list_name = 'exclude')
    LEFT JOIN (FROM matched_competitors WHERE on_rule AND duration_seconds <= 600) ON contains(lower(title), keyword)
)
SELECT keyword, count(video_id) AS blocked_count, count(*) FILTER (WHERE sole) AS sole_count,
    coalesce(sum(view_count) FILTER (WHERE sole), 0)::BIGINT AS sole_views
FROM blocks
GROUP BY ALL
