-- uses: clean_self_content clean_self_daily
SELECT uploads.subject_id, video_id, published_at,
    count(views) FILTER (WHERE date < published_at) AS days_before,
    count(views) FILTER (WHERE date >= published_at) AS days_after,
    avg(views) FILTER (WHERE date < published_at) AS avg_views_before,
    avg(views) FILTER (WHERE date >= published_at) AS avg_views_after,
    avg_views_after / nullif(avg_views_before, 0) AS lift
FROM clean_self_content AS uploads
LEFT JOIN clean_self_daily AS days ON days.subject_id = uploads.subject_id AND date - published_at BETWEEN -7 AND 6
WHERE published_at IS NOT NULL
GROUP BY uploads.subject_id, video_id, published_at
