-- uses: landed_responses
WITH requests AS (
    SELECT *, if(endpoint = 'search', 100, 1) AS units,
        bool_or(items IS NULL) OVER (PARTITION BY plan_id, task_key, run_at) AS wasted
    FROM landed_responses
)
SELECT plan_id, run_at::DATE AS run_on, count(DISTINCT (task_key, run_at)) AS attempt_count,
    sum(units)::BIGINT AS spent_units, sum(units * wasted::INTEGER)::BIGINT AS wasted_units
FROM requests
GROUP BY ALL
