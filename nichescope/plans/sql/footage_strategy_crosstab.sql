-- uses: eligible_competitors
WITH videos AS (
    SELECT *, if(channel_subscriber_count <= 400, view_count, NULL) AS small_views,
        CASE WHEN shows_footage THEN 'yes' WHEN NOT shows_footage THEN 'no' WHEN names_footage THEN 'yes'
            ELSE 'unknown' END AS footage
    FROM eligible_competitors JOIN title_matches USING (title, strategy_segment) LEFT JOIN thumbnails USING (video_id)
)
SELECT strategy_segment, video_type, footage, count(*) AS video_count,
    (1000 * sum(view_count) // count(view_count) * 0.001)::DECIMAL(20, 2) AS avg_view_count,
    count(*) FILTER (WHERE channel_subscriber_count <= 400) AS similar_scale_video_count,
    (1000 * sum(small_views) // count(small_views) * 0.001)::DECIMAL(20, 2) AS similar_scale_avg_view_count
FROM videos
GROUP BY ALL
