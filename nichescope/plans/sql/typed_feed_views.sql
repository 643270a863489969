SELECT row_no, view_count, if(refused, NULL, try_cast(view_count AS BIGINT)) AS views, refused
FROM (
    SELECT *, (view_count <> '' AND NOT regexp_full_match(view_count, ' *[+-]?\d{1,18} *')) IS TRUE AS refused
    FROM competitor_raw
)
