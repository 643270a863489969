-- uses: clean_self_content eligible_competitors
SELECT subject_id, video_id, strategy_segment, market.channel_id, own.view_count AS self_views,
    market.view_count AS market_views, market_views - self_views AS view_gap, video_type IS NOT NULL AS in_marts
FROM clean_self_content AS own
JOIN clean_competitor AS market USING (video_id)
LEFT JOIN eligible_competitors USING (video_id, strategy_segment)
WHERE video_id <> ''
