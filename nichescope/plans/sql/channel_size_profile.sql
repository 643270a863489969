-- uses: clean_competitor
SELECT grouping(strategy_segment) = 1 AS is_total, coalesce(strategy_segment, 'all') AS strategy_segment,
    count(*) AS video_count, count(channel_subscriber_count) AS known_count,
    median(channel_subscriber_count) AS median_subscribers, max(channel_subscriber_count) AS max_subscribers
FROM clean_competitor
GROUP BY ROLLUP (clean_competitor.strategy_segment)
