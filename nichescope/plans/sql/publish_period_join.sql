-- uses: clean_competitor
SELECT video_id, strategy_segment, period_name, published_at, channel_id, view_count
FROM clean_competitor JOIN publish_periods ON published_at BETWEEN first_day AND last_day
