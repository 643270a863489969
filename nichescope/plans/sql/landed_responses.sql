-- Each response once, with its items if it is readable.
SELECT * EXCLUDE (response),
    CASE WHEN json_valid(response) THEN
        CASE WHEN json_type(response, '$.items') = 'ARRAY' THEN json_extract(response, '$.items[*]') END
    END AS items,
    CASE WHEN json_valid(response) THEN response ->> '$.nextPageToken' END AS next_page
FROM (
    SELECT 'search' AS endpoint, * FROM search_pages
    UNION SELECT 'video', * FROM video_pages
    UNION SELECT 'channel', * FROM channel_pages
)
