-- uses: feed_compaction
SELECT * EXCLUDE (row_no) FROM feed_compaction
