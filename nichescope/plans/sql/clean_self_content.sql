-- uses: valid_self_content
SELECT * EXCLUDE (row_no) FROM valid_self_content
QUALIFY row_no = min(row_no) OVER (PARTITION BY subject_id, video_id)
