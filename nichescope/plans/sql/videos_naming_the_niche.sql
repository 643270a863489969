-- uses: clean_competitor title_matches
SELECT clean_competitor.* FROM clean_competitor JOIN title_matches USING (title, strategy_segment)
WHERE names_own AND names_skill
