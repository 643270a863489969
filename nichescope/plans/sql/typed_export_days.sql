SELECT row_no, date_raw,
    CASE WHEN regexp_full_match(date_raw, ' *\d{4}-\d\d-\d\d *') THEN try_cast(date_raw AS DATE) END AS date,
    date_raw IS NOT NULL AND date IS NULL AS refused
FROM self_daily_raw
