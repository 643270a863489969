-- uses: valid_competitor
WITH days AS (
    SELECT channel_id, collected_at::DATE AS day,
        last(channel_subscriber_count ORDER BY collected_at, row_no) AS subscribers
    FROM valid_competitor
    WHERE channel_id IS NOT NULL AND collected_at IS NOT NULL AND channel_subscriber_count IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY day)
        - row_number() OVER (PARTITION BY channel_id, subscribers ORDER BY day) AS stretch
    FROM days
)
SELECT channel_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY channel_id ORDER BY min(day)) AS valid_to,
    subscribers, count(*) AS observed_days
FROM stretches
GROUP BY channel_id, subscribers, stretch
