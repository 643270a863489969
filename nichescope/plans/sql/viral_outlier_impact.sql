-- uses: eligible_competitors
WITH cohorts AS (
    SELECT *, 'all' AS cohort FROM eligible_competitors
    UNION ALL
    SELECT *, 'similar_scale' FROM eligible_competitors WHERE channel_subscriber_count <= 400
), placed AS (
    SELECT *, row_number() OVER (peers ORDER BY view_count DESC) > ceil(count(*) OVER peers / 100) AS kept
    FROM cohorts
    WHERE view_count >= 0
    WINDOW peers AS (PARTITION BY strategy_segment, video_type, cohort)
)
SELECT strategy_segment, video_type, cohort, count(*) AS video_count, avg(view_count) AS mean_views,
    median(view_count) AS median_views, avg(view_count) FILTER (WHERE kept) AS trimmed_mean_views,
    max(view_count) / nullif(sum(view_count), 0) AS top_video_share
FROM placed
GROUP BY ALL
