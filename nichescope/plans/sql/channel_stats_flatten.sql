-- uses: looked_up_items
SELECT plan_id, task_key, run_at, id AS channel_id, counters[4] AS channel_subscriber_count
FROM looked_up_items
WHERE endpoint = 'channel'
