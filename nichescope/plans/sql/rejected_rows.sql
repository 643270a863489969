-- uses: valid_self_daily valid_self_content valid_competitor
WITH raw AS (
    SELECT 'self_daily_raw' AS source_table, row_no, false AS null_key FROM self_daily_raw
    UNION ALL SELECT 'self_content_raw', row_no, false FROM self_content_raw
    UNION ALL SELECT 'competitor_raw', row_no, strategy_segment IS NULL FROM competitor_raw
), kept AS (
    SELECT 'self_daily_raw' AS source_table, row_no, min(row_no) OVER (PARTITION BY subject_id, date) AS kept_row_no
    FROM valid_self_daily
    UNION ALL
    SELECT 'self_content_raw', row_no, min(row_no) OVER (PARTITION BY subject_id, video_id) FROM valid_self_content
    UNION ALL
    SELECT 'competitor_raw', row_no, min(row_no) OVER (PARTITION BY video_id, strategy_segment) FROM valid_competitor
)
SELECT source_table, row_no,
    CASE WHEN checked_rows.row_no IS NULL THEN 'filtered' WHEN null_key THEN 'null_key'
        WHEN bad_columns IS NOT NULL THEN 'malformed' ELSE 'repeated_key' END AS reason,
    if(null_key, NULL, bad_columns) AS bad_columns, kept_row_no
FROM raw LEFT JOIN checked_rows USING (source_table, row_no) LEFT JOIN kept USING (source_table, row_no)
WHERE kept_row_no IS DISTINCT FROM row_no
