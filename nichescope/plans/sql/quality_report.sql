-- uses: warehouse_rebuild null_row_count
SELECT 'row_count' AS check_name, table_name, row_count AS result FROM warehouse_rebuild
UNION ALL
SELECT 'null_rows', 'clean.self_daily', null_count FROM null_row_count
UNION ALL
SELECT 'duplicate_keys', 'clean.competitor', count(*)
FROM (SELECT 1 FROM clean_competitor GROUP BY video_id, strategy_segment HAVING count(*) > 1)
