-- uses: valid_self_daily
SELECT * EXCLUDE (row_no) FROM valid_self_daily
QUALIFY row_no = min(row_no) OVER (PARTITION BY subject_id, date)
