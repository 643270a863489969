-- uses: checked_values
-- Every data row of the raw tables, with the names of its malformed columns.
SELECT source_table, row_no,
    string_agg(column_name, ',' ORDER BY column_name) FILTER (WHERE malformed) AS bad_columns
FROM checked_values
GROUP BY ALL
