-- uses: looked_up_items
SELECT plan_id, task_key, run_at, id AS video_id,
    counters[1] AS view_count, counters[2] AS like_count, counters[3] AS comment_count, duration
FROM looked_up_items
WHERE endpoint = 'video'
