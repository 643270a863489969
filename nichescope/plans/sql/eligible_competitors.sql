-- uses: clean_competitor title_matches
SELECT clean_competitor.*, if(duration_seconds <= 60, 'shorts', 'regular') AS video_type
FROM clean_competitor JOIN title_matches USING (title, strategy_segment)
WHERE on_rule AND NOT blocked AND duration_seconds <= 600
