SELECT * FROM competitor_raw WHERE video_id IS NOT NULL AND title IS NOT NULL
