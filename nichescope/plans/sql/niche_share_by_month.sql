-- uses: eligible_competitors
WITH videos AS (
    SELECT *, date_trunc('month', published_at)::DATE AS month_start,
        rank() OVER (PARTITION BY strategy_segment, channel_id ORDER BY month_start) = 1 AS in_debut_month
    FROM eligible_competitors
    WHERE published_at IS NOT NULL
)
SELECT strategy_segment, month_start, count(*) AS video_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS video_share,
    count(DISTINCT channel_id) AS channel_count,
    count(DISTINCT channel_id) FILTER (WHERE in_debut_month) AS new_channels,
    (sum(new_channels) OVER (PARTITION BY strategy_segment ORDER BY month_start))::BIGINT AS channels_to_date
FROM videos
GROUP BY strategy_segment, month_start
