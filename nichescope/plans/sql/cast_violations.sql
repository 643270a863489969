-- uses: checked_values
SELECT source_table, column_name, count(*) AS checked_rows,
    count(*) FILTER (WHERE missing) AS missing_rows, count(*) FILTER (WHERE malformed) AS bad_rows
FROM checked_values
GROUP BY ALL
