-- uses: valid_competitor
SELECT * EXCLUDE (row_no) FROM valid_competitor
QUALIFY row_no = min(row_no) OVER (PARTITION BY video_id, strategy_segment)
