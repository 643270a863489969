-- uses: clean_self_daily
SELECT subject_id, date, date - (isodow(date) - 1)::INTEGER AS week_start FROM clean_self_daily
