SELECT * FROM self_content_raw WHERE video_id <> '合計'
