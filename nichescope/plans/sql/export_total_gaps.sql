-- uses: clean_self_daily clean_self_content
WITH totals AS (
    SELECT 'self_daily_raw' AS source_table, subject_id, row_no, views FROM self_daily_raw WHERE date_raw = '合計'
    UNION ALL
    SELECT 'self_content_raw', subject_id, row_no, view_count FROM self_content_raw WHERE video_id = '合計'
), loaded AS (
    SELECT 'self_daily_raw' AS source_table, subject_id, sum(views) AS summed FROM clean_self_daily GROUP BY ALL
    UNION ALL
    SELECT 'self_content_raw', subject_id, sum(view_count) FROM clean_self_content GROUP BY ALL
)
SELECT source_table, subject_id, first(views ORDER BY row_no)::BIGINT AS stated_views,
    coalesce(summed, 0)::BIGINT AS loaded_views, stated_views - loaded_views AS missing_views
FROM totals LEFT JOIN loaded USING (source_table, subject_id)
WHERE regexp_full_match(views, ' *[+-]?\d{1,18} *')
GROUP BY source_table, subject_id, summed
