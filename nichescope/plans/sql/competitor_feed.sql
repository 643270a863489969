-- uses: feed_csv_append
SELECT * EXCLUDE (response_id, item_no) FROM feed_csv_append
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY response_id, item_no) = 1
