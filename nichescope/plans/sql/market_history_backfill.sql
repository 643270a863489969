-- uses: valid_competitor title_matches
WITH standing AS (
    SELECT *, channel_subscriber_count <= 400 AS small, if(small, view_count, NULL) AS small_views
    FROM (SELECT DISTINCT collected_at::DATE AS as_of FROM valid_competitor)
    JOIN valid_competitor ON collected_at::DATE <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, video_id, strategy_segment ORDER BY collected_at DESC, row_no DESC) = 1
)
SELECT as_of, strategy_segment, if(duration_seconds <= 60, 'shorts', 'regular') AS video_type,
    (1000 * sum(view_count) // count(view_count) * 0.001)::DECIMAL(20, 2) AS avg_view_count,
    (1000 * sum(like_count) // count(like_count) * 0.001)::DECIMAL(20, 2) AS avg_like_count,
    (1000 * sum(comment_count) // count(comment_count) * 0.001)::DECIMAL(20, 2) AS avg_comment_count,
    (1000 * sum(duration_seconds) // count(duration_seconds) * 0.001)::DECIMAL(20, 2) AS avg_duration_seconds,
    count(duration_seconds) AS video_count,
    (1000 * sum(channel_subscriber_count) // count(channel_subscriber_count) * 0.001)::DECIMAL(20, 2)
        AS avg_channel_subscriber_count,
    (1000 * sum(small_views) // count(small_views) * 0.001)::DECIMAL(20, 2) AS similar_scale_avg_view_count,
    nullif(count(*) FILTER (WHERE small), 0) AS similar_scale_video_count
FROM standing JOIN title_matches USING (title, strategy_segment)
WHERE on_rule AND NOT blocked AND duration_seconds <= 600
GROUP BY ALL
