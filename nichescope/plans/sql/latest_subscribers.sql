SELECT subject_id,
    first(channel_subscribers ORDER BY date_raw DESC NULLS FIRST, row_no)::BIGINT AS subscribers,
    (first(channel_subscribers ORDER BY date_raw DESC, row_no)
        FILTER (WHERE regexp_full_match(date_raw, '\d{4}-\d\d-\d\d')))::BIGINT AS dated_subscribers
FROM self_daily_raw
WHERE regexp_full_match(channel_subscribers, ' *[+-]?\d{1,18} *')
GROUP BY subject_id
