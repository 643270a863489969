SELECT row_no, watch_time_hours,
    CASE WHEN regexp_full_match(watch_time_hours, ' *[+-]?\d{1,12}(\.\d{1,10})? *')
        THEN (watch_time_hours::DECIMAL(22, 10) * 60)::DECIMAL(20, 2) END AS watch_time_minutes
FROM self_daily_raw
