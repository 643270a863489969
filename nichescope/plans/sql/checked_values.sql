-- Every value that the clean layer types, one per row, with whether it is missing or malformed.
WITH cells AS (
    SELECT 'self_daily_raw' AS source_table, row_no, column_name, text
    FROM (FROM self_daily_raw WHERE regexp_full_match(date_raw, '\d{4}-\d\d-\d\d'))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        date_raw, views, watch_time_hours, subscribers_gained, subscribers_lost, engaged_views, impressions,
        impression_ctr, likes, shares, comments_added))
    UNION ALL
    SELECT 'self_content_raw', row_no, column_name, text
    FROM (FROM self_content_raw WHERE video_id <> '合計')
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        published_at, duration_seconds, view_count, like_count, comment_count, shares, engaged_views,
        subscribers_gained, subscribers_lost, impressions, impression_ctr))
    UNION ALL
    SELECT 'competitor_raw', row_no, column_name, text
    FROM (FROM competitor_raw WHERE video_id IS NOT NULL AND title IS NOT NULL)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        published_at, channel_subscriber_count, view_count, like_count, comment_count, duration, collected_at))
)
SELECT source_table, row_no, column_name,
    coalesce(text, '') = '' AS missing,
    NOT missing AND NOT CASE
        WHEN column_name = 'published_at' AND source_table = 'self_content_raw'
            THEN regexp_full_match(bare, '[A-Za-z]{3} \d\d?, \d{4}') AND try_strptime(bare, '%b %d, %Y') IS NOT NULL
        WHEN column_name IN ('date_raw', 'published_at')
            THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND try_cast(bare AS DATE) IS NOT NULL
        WHEN column_name = 'collected_at'
            THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND try_cast(bare AS TIMESTAMP) IS NOT NULL
        WHEN column_name = 'duration'
            THEN regexp_full_match(bare, 'P(\d{1,9}W)?(\d{1,9}D)?(T(\d{1,9}H)?(\d{1,9}M)?(\d{1,9}(\.\d+)?S)?)?')
                AND right(bare, 1) NOT IN ('P', 'T')
        WHEN column_name IN ('watch_time_hours', 'impression_ctr')
            THEN regexp_full_match(bare, '[+-]?\d{1,12}(\.\d{1,10})?')
        ELSE regexp_full_match(bare, '[+-]?\d{1,18}')
    END AS malformed
FROM (SELECT *, trim(text, ' ') AS bare FROM cells)
