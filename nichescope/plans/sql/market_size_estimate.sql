-- uses: valid_competitor title_matches
WITH ids AS (
    SELECT strategy_segment, unit, id, count(DISTINCT collected_at::DATE) AS days
    FROM (
        SELECT *, unnest(['video', 'channel']) AS unit, unnest([video_id, channel_id]) AS id
        FROM valid_competitor JOIN title_matches USING (title, strategy_segment)
        WHERE on_rule AND NOT blocked AND duration_seconds <= 600 AND collected_at IS NOT NULL
    )
    WHERE id <> ''
    GROUP BY ALL
)
SELECT strategy_segment, unit, count(*) AS observed,
    count(*) FILTER (WHERE days = 1) AS seen_once,
    count(*) FILTER (WHERE days = 2) AS seen_twice,
    observed + seen_once * (seen_once - 1) / (2 * (seen_twice + 1)) AS estimated_total,
    observed / estimated_total AS found_share
FROM ids
GROUP BY strategy_segment, unit
