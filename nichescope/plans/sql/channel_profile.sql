-- uses: eligible_competitors
WITH latest AS (
    SELECT channel_id, channel_title, channel_subscriber_count AS subscribers,
        count(*) FILTER (WHERE strategy_segment = 'own_strategy') OVER channel AS own_strategy_videos,
        count(*) FILTER (WHERE strategy_segment = 'mainstream') OVER channel AS mainstream_videos
    FROM eligible_competitors
    WINDOW channel AS (PARTITION BY channel_id)
    QUALIFY row_number() OVER (channel ORDER BY collected_at DESC NULLS LAST, video_id, strategy_segment) = 1
), videos AS (
    SELECT channel_id, video_id, max(view_count) AS views FROM eligible_competitors GROUP BY ALL
)
SELECT latest.*,
    ['mainstream', 'mixed', 'own_strategy'][sign(own_strategy_videos - mainstream_videos) + 2] AS leaning,
    count(*) AS video_count, sum(views)::BIGINT AS total_views, median(views) AS median_views
FROM latest JOIN videos USING (channel_id)
GROUP BY ALL
