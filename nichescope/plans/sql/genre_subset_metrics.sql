-- uses: competitor_segment genre_filter
SELECT strategy_segment, video_type, market.video_count, market.avg_view_count,
    coalesce(genre.video_count, 0) AS genre_video_count, genre.avg_view_count AS genre_avg_view_count
FROM competitor_segment AS market LEFT JOIN genre_filter AS genre USING (strategy_segment, video_type)
