-- uses: publish_period_join
SELECT period_name, count(video_id) AS row_count, count(DISTINCT video_id) AS video_count,
    count(DISTINCT channel_id) AS channel_count
FROM publish_periods LEFT JOIN publish_period_join USING (period_name)
GROUP BY ALL
