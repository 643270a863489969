-- uses: self_weekly
SELECT subject_id, week.week_start,
    (SELECT count(*) FROM clean_self_daily AS days
        WHERE days.subject_id = week.subject_id AND date - week.week_start BETWEEN 0 AND 6) AS day_count,
    week.total_views,
    week.total_views / nullif(max(past.total_views) FILTER (WHERE week.week_start - past.week_start = 7), 0) - 1
        AS views_change,
    avg(past.total_views) FILTER (WHERE week.week_start - past.week_start <= 21) AS avg_views_4w,
    coalesce(sum(past.total_subscribers_net), 0)::BIGINT AS subscribers_net_to_date
FROM self_weekly AS week JOIN self_weekly AS past USING (subject_id)
WHERE past.week_start <= week.week_start
GROUP BY week.subject_id, week.week_start, week.total_views
