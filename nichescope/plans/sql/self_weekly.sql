-- uses: clean_self_daily
SELECT subject_id, date_trunc('week', date)::DATE AS week_start,
    sum(views)::BIGINT AS total_views,
    sum(watch_time_minutes)::DECIMAL(20, 2) AS total_watch_time_minutes,
    sum(subscribers_net)::BIGINT AS total_subscribers_net,
    sum(engaged_views)::BIGINT AS total_engaged_views,
    sum(likes)::BIGINT AS total_likes,
    sum(shares)::BIGINT AS total_shares,
    sum(comments_added)::BIGINT AS total_comments
FROM clean_self_daily
GROUP BY ALL
