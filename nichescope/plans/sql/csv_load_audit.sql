-- uses: landed_records
WITH parsed AS (
    SELECT file_id, count(*) - 1 AS records, bool_and(well_quoted) AS well_quoted,
        arg_min(len(fields), record_no) AS header_width, count(DISTINCT len(fields)) AS widths
    FROM landed_records
    GROUP BY ALL
)
SELECT file_id,
    CASE WHEN kind NOT IN ('daily', 'content', 'competitor') THEN 'unknown_kind'
        WHEN records IS NULL THEN 'empty'
        WHEN NOT well_quoted THEN 'bad_quoting'
        WHEN kind || header_width NOT IN ('daily34', 'content20', 'competitor12', 'competitor13') THEN 'bad_header'
        WHEN widths > 1 THEN 'bad_width'
        ELSE 'loaded' END AS verdict,
    if(verdict = 'loaded', records, NULL) AS record_count,
    nullif(min(file_id) OVER (PARTITION BY kind, subject_id, body), file_id) AS copy_of
FROM landed_files LEFT JOIN parsed USING (file_id)
