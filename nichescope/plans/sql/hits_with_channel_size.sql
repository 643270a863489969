-- uses: search_results_flatten channel_stats_flatten
SELECT response_id, item_no, channel_id,
    if(answers.channel_id IS NULL, 0, channel_subscriber_count) AS channel_subscriber_count
FROM search_results_flatten LEFT JOIN channel_stats_flatten AS answers USING (plan_id, task_key, run_at, channel_id)
