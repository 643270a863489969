-- uses: on_topic_hits hits_with_video_stats hits_with_channel_size
SELECT response_id, item_no, hits.video_id, title, published_at, hits.channel_id, channel_title,
    channel_subscriber_count, view_count, like_count, comment_count, duration, strategy_segment,
    strftime(run_at, '%Y-%m-%dT%H:%M:%S') AS collected_at
FROM on_topic_hits AS hits
JOIN hits_with_video_stats USING (response_id, item_no)
JOIN hits_with_channel_size USING (response_id, item_no)
