-- uses: response_items
-- The last item of each id in an attempt's lookups, with its views, likes, comments and subscribers.
SELECT endpoint, plan_id, task_key, run_at, item ->> '$.id' AS id, item ->> '$.contentDetails.duration' AS duration,
    [
        CASE WHEN text IS NULL THEN 0 WHEN regexp_full_match(text, ' *[+-]?\d{1,18} *') THEN text::BIGINT END
        FOR text IN json_extract_string(item, [
            '$.statistics.viewCount', '$.statistics.likeCount', '$.statistics.commentCount',
            '$.statistics.subscriberCount'])
    ] AS counters
FROM response_items
WHERE endpoint <> 'search' AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY endpoint, plan_id, task_key, run_at, id ORDER BY response_id DESC, item_no DESC) = 1
