SELECT row_no, published_at,
    try_strptime(regexp_extract(published_at, '^ *([A-Za-z]{3} \d\d?, \d{4}) *$', 1), '%b %d, %Y')::DATE
        AS published_on
FROM self_content_raw
