-- uses: response_items
SELECT response_id, item_no, plan_id, task_key, run_at, strategy_segment,
    item ->> '$.id.videoId' AS video_id,
    item ->> '$.snippet.title' AS title,
    left(item ->> '$.snippet.publishedAt', 10) AS published_at,
    item ->> '$.snippet.channelId' AS channel_id,
    item ->> '$.snippet.channelTitle' AS channel_title
FROM response_items
WHERE endpoint = 'search'
