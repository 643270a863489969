-- uses: search_results_flatten
WITH hits AS (
    SELECT plan_id, task_key, run_at, count(*) AS hits, count(video_id) AS videos,
        count(DISTINCT channel_id) AS channels
    FROM search_results_flatten
    GROUP BY ALL
), pages AS (
    SELECT plan_id, task_key, run_at, count(items) < count(*) AS broken,
        max(page_no) FILTER (WHERE endpoint = 'search' AND coalesce(next_page, '') = '') AS last_page,
        list(DISTINCT page_no ORDER BY page_no) FILTER (WHERE endpoint = 'search') AS searched,
        list(endpoint || page_no) AS landed
    FROM landed_responses
    GROUP BY ALL
)
SELECT plan_id, task_key, run_at, coalesce(hits, 0) AS hit_count,
    CASE WHEN broken THEN 'broken'
        WHEN (searched = generate_series(1, last_page)) IS NOT TRUE THEN 'search_incomplete'
        WHEN NOT list_has_all(landed, ['video' || page FOR page IN generate_series(1, (videos + 49) // 50)]
            || ['channel' || page FOR page IN generate_series(1, (channels + 49) // 50)]) THEN 'lookups_missing'
        ELSE 'whole' END AS verdict
FROM pages LEFT JOIN hits USING (plan_id, task_key, run_at)
