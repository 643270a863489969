-- uses: valid_self_daily
SELECT *, first_value(views) OVER (PARTITION BY subject_id, date ORDER BY row_no) AS first_views
FROM valid_self_daily
QUALIFY row_no = max(row_no) OVER (PARTITION BY subject_id, date)
