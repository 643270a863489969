-- uses: checked_rows
WITH exported AS (
    SELECT subject_id, 'daily' AS export_kind, 'self_daily_raw' AS source_table, row_no, date_raw AS row_key
    FROM self_daily_raw
    UNION ALL
    SELECT subject_id, 'content', 'self_content_raw', row_no, video_id FROM self_content_raw
), marked AS (
    SELECT exported.*, checked_rows.row_no IS NOT NULL AS is_data, bad_columns,
        count(*) OVER (PARTITION BY subject_id, export_kind, row_key) AS copies
    FROM exported LEFT JOIN checked_rows USING (source_table, row_no)
)
SELECT subject_id, export_kind, count(*) FILTER (WHERE is_data) AS data_rows, count(bad_columns) AS malformed_rows,
    count(DISTINCT row_key) FILTER (WHERE is_data AND copies > 1) AS repeated_keys,
    malformed_rows = 0 AND repeated_keys = 0 AS accepted
FROM marked
GROUP BY subject_id, export_kind
