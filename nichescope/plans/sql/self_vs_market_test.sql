-- uses: own_videos eligible_competitors
WITH own AS (
    SELECT subject_id, video_type, count(*) AS n, avg(ln(1 + view_count)) AS mean,
        var_samp(ln(1 + view_count)) / count(*) AS error
    FROM own_videos
    WHERE view_count >= 0
    GROUP BY ALL
), market AS (
    SELECT strategy_segment, video_type, count(*) AS n, avg(ln(1 + view_count)) AS mean,
        var_samp(ln(1 + view_count)) / count(*) AS error
    FROM eligible_competitors
    WHERE view_count >= 0 AND channel_subscriber_count <= 400
    GROUP BY ALL
)
SELECT subject_id, strategy_segment, video_type, own.n AS self_count, market.n AS market_count,
    exp(own.mean - market.mean) AS view_ratio,
    (own.mean - market.mean) / nullif(sqrt(own.error + market.error), 0) AS t_statistic,
    (own.error + market.error) ** 2 / nullif(own.error ** 2 / (own.n - 1) + market.error ** 2 / (market.n - 1), 0)
        AS degrees_of_freedom
FROM own JOIN market USING (video_type)
WHERE own.n > 1 AND market.n > 1
