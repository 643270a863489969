SELECT * FROM competitor_raw
