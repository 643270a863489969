-- uses: search_results_flatten channel_stats_flatten
SELECT plan_id, task_key, run_at, channel_id, count(*) AS hit_count, count(answers.channel_id) > 0 AS answered
FROM search_results_flatten LEFT JOIN channel_stats_flatten AS answers USING (plan_id, task_key, run_at, channel_id)
WHERE channel_id IS NOT NULL
GROUP BY ALL
