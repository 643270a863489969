-- uses: search_task_grid
SELECT plan_id, task_key, row_number() OVER (PARTITION BY plan_id ORDER BY task_seq) AS queue_no,
    search_query, first_day, last_day
FROM search_task_grid ANTI JOIN task_ledger USING (plan_id, task_key)
