-- uses: clean_competitor competitor_upsert title_matches
WITH survivors AS (
    SELECT 'first_per_segment' AS policy, * FROM clean_competitor
    UNION ALL BY NAME
    SELECT 'first_per_video' AS policy, * FROM valid_competitor
    QUALIFY row_no = min(row_no) OVER (PARTITION BY video_id)
    UNION ALL BY NAME
    SELECT 'latest_per_segment' AS policy, * FROM competitor_upsert
)
SELECT policy, strategy_segment, if(duration_seconds <= 60, 'shorts', 'regular') AS video_type,
    count(*) AS video_count,
    (1000 * sum(view_count) // count(view_count) * 0.001)::DECIMAL(20, 2) AS avg_view_count,
    (1000 * sum(channel_subscriber_count) // count(channel_subscriber_count) * 0.001)::DECIMAL(20, 2)
        AS avg_channel_subscriber_count
FROM survivors JOIN title_matches USING (title, strategy_segment)
WHERE on_rule AND NOT blocked AND duration_seconds <= 600
GROUP BY ALL
