-- uses: clean_competitor title_matches
SELECT * FROM clean_competitor JOIN title_matches USING (title, strategy_segment)
