-- uses: search_results_flatten video_stats_flatten
SELECT response_id, item_no, video_id, view_count, like_count, comment_count, duration
FROM search_results_flatten LEFT JOIN video_stats_flatten USING (plan_id, task_key, run_at, video_id)
