-- uses: checked_rows
SELECT subject_id, video_id, title,
    try_strptime(trim(published_at), '%b %d, %Y')::DATE AS published_at,
    try_cast(duration_seconds AS BIGINT) AS duration_seconds,
    try_cast(view_count AS BIGINT) AS view_count,
    try_cast(like_count AS BIGINT) AS like_count,
    try_cast(comment_count AS BIGINT) AS comment_count,
    try_cast(shares AS BIGINT) AS shares,
    try_cast(engaged_views AS BIGINT) AS engaged_views,
    try_cast(subscribers_gained AS BIGINT) - try_cast(subscribers_lost AS BIGINT) AS subscribers_net,
    try_cast(impressions AS BIGINT) AS impressions,
    try_cast(impression_ctr AS DECIMAL(28, 10)) AS impression_ctr,
    row_no
FROM self_content_raw JOIN checked_rows USING (row_no)
WHERE source_table = 'self_content_raw' AND bad_columns IS NULL
