-- uses: strategy_comparison
SELECT subject_id, (row_number() OVER (PARTITION BY subject_id ORDER BY segment, video_type))::INTEGER AS line_no,
    * EXCLUDE (subject_id)
FROM strategy_comparison
