-- uses: table_row_counts
SELECT * FROM table_row_counts
