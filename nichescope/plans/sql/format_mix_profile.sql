-- uses: clean_competitor
WITH videos AS (
    SELECT *, if(duration_seconds <= 60, view_count, NULL) AS shorts_views,
        if(duration_seconds BETWEEN 61 AND 600, view_count, NULL) AS regular_views
    FROM clean_competitor
)
SELECT strategy_segment,
    count(*) FILTER (WHERE duration_seconds <= 60) AS shorts_count,
    count(*) FILTER (WHERE duration_seconds BETWEEN 61 AND 600) AS regular_count,
    count(*) FILTER (WHERE duration_seconds > 600) AS long_count,
    count(*) - count(duration_seconds) AS unknown_count,
    (1000 * sum(duration_seconds) // count(duration_seconds) * 0.001)::DECIMAL(20, 2) AS avg_duration_seconds,
    (1000 * sum(shorts_views) // count(shorts_views) * 0.001)::DECIMAL(20, 2) AS shorts_avg_views,
    (1000 * sum(regular_views) // count(regular_views) * 0.001)::DECIMAL(20, 2) AS regular_avg_views,
    (((shorts_avg_views * 100000)::HUGEINT // nullif((regular_avg_views * 100)::HUGEINT, 0)) * 0.001)::DECIMAL(20, 2)
        AS shorts_to_regular
FROM videos
GROUP BY strategy_segment
