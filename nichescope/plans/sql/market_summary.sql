-- uses: competitor_segment similar_scale_cohort
SELECT * FROM competitor_segment LEFT JOIN similar_scale_cohort USING (strategy_segment, video_type)
