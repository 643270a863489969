-- uses: eligible_competitors
WITH ranked AS (
    SELECT *, (rank() OVER by_views + count(*) OVER by_views) / 2 AS mid_rank,
        count(*) OVER (PARTITION BY period_name, video_type, view_count) AS tied
    FROM eligible_competitors JOIN publish_periods ON published_at BETWEEN first_day AND last_day
    WHERE view_count IS NOT NULL
    WINDOW by_views AS (PARTITION BY period_name, video_type ORDER BY view_count)
), sums AS (
    SELECT period_name, video_type, count(*) AS n, count(*) FILTER (WHERE strategy_segment = 'own_strategy') AS a,
        n - a AS b, sum(mid_rank) FILTER (WHERE strategy_segment = 'own_strategy') - a * (a + 1) / 2 AS u,
        sum(tied * tied - 1) AS ties
    FROM ranked
    GROUP BY period_name, video_type
)
SELECT period_name, video_type, a AS own_count, b AS mainstream_count, u AS u_statistic,
    u / (a * b) AS win_probability,
    (u - a * b / 2) / nullif(sqrt(a * b / 12 * (n + 1 - ties / (n * (n - 1)))), 0) AS z_score
FROM sums
WHERE a > 0 AND b > 0
