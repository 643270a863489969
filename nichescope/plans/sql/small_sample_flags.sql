-- uses: strategy_comparison
SELECT subject_id, segment, video_type, coalesce(similar_scale_video_count, 0) AS cohort_size,
    similar_scale_avg_view_count, cohort_size < 10 AS small_sample
FROM strategy_comparison
