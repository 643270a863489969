-- uses: pending_tasks on_topic_hits attempt_health
WITH chosen AS (
    SELECT plan_id, task_key, min(run_at) AS run_at
    FROM attempt_health
    SEMI JOIN pending_tasks USING (plan_id, task_key)
    WHERE verdict = 'whole'
    GROUP BY ALL
)
SELECT plan_id, task_key,
    CASE WHEN queue_no IS NULL THEN 'skipped' WHEN run_at IS NULL THEN 'open' ELSE 'collected' END AS status,
    run_at, count(video_id) AS rows_appended
FROM search_task_grid
LEFT JOIN pending_tasks USING (plan_id, task_key)
LEFT JOIN chosen USING (plan_id, task_key)
LEFT JOIN on_topic_hits USING (plan_id, task_key, run_at)
GROUP BY ALL
