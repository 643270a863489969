-- uses: on_topic_hits
WITH effort AS (
    SELECT plan_id, task_key, count(DISTINCT run_at) AS attempt_count, count(*) AS page_count,
        coalesce(sum(len(items)), 0)::BIGINT AS hit_count
    FROM landed_responses
    WHERE endpoint = 'search'
    GROUP BY ALL
), sightings AS (
    SELECT *, row_number() OVER (PARTITION BY plan_id, video_id ORDER BY response_id, item_no) AS sighting_no
    FROM on_topic_hits
)
SELECT effort.*, count(DISTINCT video_id) AS kept_videos, count(*) FILTER (WHERE sighting_no = 1) AS new_videos
FROM effort LEFT JOIN sightings USING (plan_id, task_key)
GROUP BY ALL
