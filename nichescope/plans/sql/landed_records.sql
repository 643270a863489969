-- Every record of every file, the header as number 0, found by cutting the text into quoted runs and separators.
WITH tokens AS (
    SELECT file_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS position
    FROM (
        SELECT file_id, regexp_replace(body, '^\x{FEFF}', '') AS text,
            regexp_extract_all(text || if(ends_with(text, chr(10)), '', chr(13) || chr(10)),
                '"[^"]*"?|,|\r?\n|\r|[^",\r\n]+') AS pieces
        FROM landed_files
    )
    WHERE text <> ''
), placed AS (
    SELECT *, token IN (chr(10), chr(13) || chr(10)) AS ends_record, ends_record OR token = ',' AS ends_field,
        count(*) FILTER (WHERE ends_record) OVER earlier AS record_no,
        count(*) FILTER (WHERE ends_field) OVER earlier AS field_no
    FROM tokens
    WINDOW earlier AS (PARTITION BY file_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), written AS (
    SELECT file_id, record_no, field_no, string_agg(if(ends_field, '', token), '' ORDER BY position) AS field
    FROM placed
    GROUP BY ALL
)
SELECT file_id, record_no, bool_and(regexp_full_match(field, '("[^"]*")+|[^"]*')) AS well_quoted,
    list(if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')) ORDER BY field_no) AS fields
FROM written
GROUP BY ALL
