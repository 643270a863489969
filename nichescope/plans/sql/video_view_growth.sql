-- uses: valid_competitor
SELECT video_id, count(DISTINCT collected_at) AS snapshot_count,
    min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at,
    first(view_count ORDER BY collected_at, row_no DESC) AS first_views,
    last(view_count ORDER BY collected_at, row_no) AS last_views,
    (last_views - first_views) / (epoch(last_collected_at - first_collected_at) / 86400) AS views_per_day
FROM valid_competitor
WHERE video_id <> '' AND collected_at IS NOT NULL AND view_count IS NOT NULL
GROUP BY video_id
HAVING snapshot_count > 1
