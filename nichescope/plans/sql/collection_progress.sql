-- uses: pending_tasks
WITH counted AS (
    SELECT plan_id, count(task_seq) AS total_tasks, count(task_seq) - count(queue_no) AS done_tasks,
        coalesce(DATE '2026-04-30' - start_date, 0) + 1 AS days_elapsed
    FROM collection_plans LEFT JOIN search_task_grid USING (plan_id) LEFT JOIN pending_tasks USING (plan_id, task_key)
    GROUP BY plan_id, start_date
)
SELECT *,
    CASE WHEN done_tasks > 0 AND days_elapsed > 0 THEN ceil(total_tasks * days_elapsed / done_tasks)::BIGINT END
        AS estimated_total_days,
    done_tasks = total_tasks AS complete
FROM counted
