-- uses: eligible_competitors
WITH channels AS (
    SELECT strategy_segment, video_type, avg(view_count) AS views, avg(channel_subscriber_count) AS subscribers,
        sum(view_count) / nullif(sum(sum(view_count)) OVER (PARTITION BY strategy_segment, video_type), 0) AS share
    FROM eligible_competitors
    WHERE channel_id IS NOT NULL AND view_count >= 0
    GROUP BY strategy_segment, video_type, channel_id
)
SELECT strategy_segment, video_type, count(*) AS channel_count, avg(views) AS avg_views_per_channel,
    avg(subscribers) AS avg_subscribers_per_channel, max(share) AS top_channel_share,
    sum(share * share) AS concentration
FROM channels
GROUP BY ALL
