-- uses: matched_competitors
WITH clean AS (
    SELECT strategy_segment AS segment, NOT blocked AS allowed, allowed AND duration_seconds <= 600 AS brief,
        brief AND on_rule AS eligible, eligible AND channel_subscriber_count <= 400 AS small
    FROM matched_competitors
)
SELECT segment AS strategy_segment,
    (SELECT count(*) FROM competitor_raw WHERE strategy_segment = segment) AS raw_rows,
    (SELECT count(*) FROM valid_competitor WHERE strategy_segment = segment) AS valid_rows,
    count(allowed) AS clean_rows,
    count(*) FILTER (WHERE allowed) AS not_excluded,
    count(*) FILTER (WHERE brief) AS within_duration,
    count(*) FILTER (WHERE eligible) AS rule_matched,
    count(*) FILTER (WHERE small) AS similar_scale
FROM (VALUES ('own_strategy'), ('mainstream')) AS strategies (segment) LEFT JOIN clean USING (segment)
GROUP BY segment
