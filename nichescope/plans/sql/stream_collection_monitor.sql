-- uses: landed_responses
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS response_count,
    count(*) - count(items) AS unreadable_count, coalesce(sum(len(items)), 0)::BIGINT AS item_count
FROM landed_responses
GROUP BY ALL
