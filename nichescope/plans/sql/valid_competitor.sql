-- uses: checked_rows feed_durations
SELECT video_id, title,
    try_cast(published_at AS DATE) AS published_at,
    channel_id, channel_title,
    try_cast(channel_subscriber_count AS BIGINT) AS channel_subscriber_count,
    try_cast(view_count AS BIGINT) AS view_count,
    try_cast(like_count AS BIGINT) AS like_count,
    try_cast(comment_count AS BIGINT) AS comment_count,
    duration_seconds, strategy_segment,
    try_cast(trim(collected_at) AS TIMESTAMP) AS collected_at,
    row_no
FROM competitor_raw JOIN checked_rows USING (row_no) JOIN feed_durations USING (row_no)
WHERE source_table = 'competitor_raw' AND bad_columns IS NULL AND strategy_segment IS NOT NULL
