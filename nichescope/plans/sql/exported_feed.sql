SELECT * EXCLUDE (row_no, has_footage) FROM competitor_raw
