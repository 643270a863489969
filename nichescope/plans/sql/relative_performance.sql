-- uses: strategy_comparison
SELECT subject_id, rival.segment, video_type, own.avg_view_count AS self_views,
    if(video_type = 'shorts', rival.similar_scale_avg_view_count, rival.normalized_avg_view_count) AS competitor_views,
    (((competitor_views * 100000)::HUGEINT // nullif((self_views * 100)::HUGEINT, 0)) * 0.001)::DECIMAL(20, 2) AS ratio,
    ['self', 'tie', 'competitor'][sign(competitor_views - self_views) + 2] AS leader
FROM strategy_comparison AS rival JOIN strategy_comparison AS own USING (subject_id, video_type)
WHERE own.segment = 'self' AND rival.segment <> 'self'
