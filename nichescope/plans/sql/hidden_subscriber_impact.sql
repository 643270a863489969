-- uses: eligible_competitors
SELECT strategy_segment, video_type, count(*) AS video_count,
    count(*) FILTER (WHERE channel_subscriber_count = 0) AS zero_count,
    (1000 * sum(view_count) // count(view_count) * 0.001)::DECIMAL(20, 2) AS avg_view_count,
    (1000 * sum(shown_views) // count(shown_views) * 0.001)::DECIMAL(20, 2) AS avg_views_without_zeros
FROM (SELECT *, if(channel_subscriber_count = 0, NULL, view_count) AS shown_views FROM eligible_competitors)
WHERE channel_subscriber_count <= 400
GROUP BY ALL
