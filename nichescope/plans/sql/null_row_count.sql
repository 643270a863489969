-- uses: clean_self_daily
SELECT count(*) AS null_count FROM clean_self_daily WHERE date IS NULL OR views IS NULL OR watch_time_minutes IS NULL
