-- uses: eligible_competitors
WITH ranked AS (
    SELECT *,
        (rank() OVER by_size + count(*) OVER by_size) / 2 AS size_rank,
        (rank() OVER by_views + count(*) OVER by_views) / 2 AS view_rank
    FROM eligible_competitors
    WHERE view_count >= 0 AND channel_subscriber_count > 0
    WINDOW by_size AS (PARTITION BY strategy_segment, video_type ORDER BY channel_subscriber_count),
        by_views AS (PARTITION BY strategy_segment, video_type ORDER BY view_count)
)
SELECT strategy_segment, video_type, count(*) AS video_count,
    nullif(corr(view_count, channel_subscriber_count), 'NaN') AS pearson,
    nullif(corr(view_rank, size_rank), 'NaN') AS spearman
FROM ranked
GROUP BY ALL
