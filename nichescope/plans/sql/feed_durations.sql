SELECT row_no, duration,
    CASE WHEN well_formed THEN round(list_sum([
        try_cast(part[:-2] AS DECIMAL(24, 12)) * MAP {'W': 604800, 'D': 86400, 'H': 3600, 'M': 60, 'S': 1}[part[-1]]
        FOR part IN regexp_extract_all(duration, '[\d.]+[WDHMS]')
    ]))::BIGINT END AS duration_seconds
FROM (
    SELECT *, right(trim(duration, ' '), 1) NOT IN ('P', 'T') AND regexp_full_match(
        duration, ' *P(\d{1,9}W)?(\d{1,9}D)?(T(\d{1,9}H)?(\d{1,9}M)?(\d{1,9}(\.\d+)?S)?)? *') AS well_formed
    FROM competitor_raw
)
