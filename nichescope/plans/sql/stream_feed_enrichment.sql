-- uses: feed_csv_append
SELECT * FROM feed_csv_append
