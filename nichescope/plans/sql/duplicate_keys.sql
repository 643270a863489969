SELECT video_id, strategy_segment, count(*) AS row_count,
    count(DISTINCT (title, published_at, channel_id, channel_title, channel_subscriber_count, view_count,
        like_count, comment_count, duration, has_footage, collected_at)) AS variant_count,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM competitor_raw
WHERE video_id IS NOT NULL AND strategy_segment IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
