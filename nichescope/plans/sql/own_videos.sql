-- uses: clean_self_content
SELECT *, if(duration_seconds <= 60, 'shorts', 'regular') AS video_type
FROM clean_self_content
WHERE duration_seconds <= 600
