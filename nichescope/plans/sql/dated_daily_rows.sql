SELECT * FROM self_daily_raw WHERE regexp_full_match(date_raw, '\d{4}-\d\d-\d\d')
