-- uses: clean_competitor
SELECT * FROM clean_competitor WHERE duration_seconds <= 600
