-- uses: feed_compaction
SELECT * FROM feed_compaction
