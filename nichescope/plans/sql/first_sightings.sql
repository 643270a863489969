SELECT * FROM competitor_raw
QUALIFY row_no = min(row_no) OVER (PARTITION BY nullif(video_id, ''))
