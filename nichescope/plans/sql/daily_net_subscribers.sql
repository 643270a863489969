SELECT row_no, subscribers_gained, subscribers_lost,
    CASE WHEN regexp_full_match(subscribers_gained, ' *[+-]?\d{1,18} *')
        AND regexp_full_match(subscribers_lost, ' *[+-]?\d{1,18} *')
        THEN subscribers_gained::BIGINT - subscribers_lost::BIGINT END AS subscribers_net
FROM self_daily_raw
