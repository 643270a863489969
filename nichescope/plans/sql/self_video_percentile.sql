-- uses: own_videos eligible_competitors
SELECT subject_id, own.video_id, strategy_segment, video_type, own.view_count, count(peer.view_count) AS peer_count,
    avg((sign(own.view_count - peer.view_count) + 1) / 2) AS percentile
FROM (SELECT *, unnest(['own_strategy', 'mainstream']) AS strategy_segment FROM own_videos) AS own
LEFT JOIN (FROM eligible_competitors WHERE channel_subscriber_count <= 400) AS peer
    USING (strategy_segment, video_type)
WHERE own.view_count IS NOT NULL
GROUP BY ALL
