-- uses: checked_rows
SELECT subject_id,
    try_cast(date_raw AS DATE) AS date,
    try_cast(views AS BIGINT) AS views,
    (try_cast(watch_time_hours AS DECIMAL(22, 10)) * 60)::DECIMAL(20, 2) AS watch_time_minutes,
    try_cast(subscribers_gained AS BIGINT) - try_cast(subscribers_lost AS BIGINT) AS subscribers_net,
    try_cast(engaged_views AS BIGINT) AS engaged_views,
    try_cast(impressions AS BIGINT) AS impressions,
    try_cast(impression_ctr AS DECIMAL(28, 10)) AS impression_ctr,
    try_cast(likes AS BIGINT) AS likes,
    try_cast(shares AS BIGINT) AS shares,
    try_cast(comments_added AS BIGINT) AS comments_added,
    row_no
FROM self_daily_raw JOIN checked_rows USING (row_no)
WHERE source_table = 'self_daily_raw' AND bad_columns IS NULL
