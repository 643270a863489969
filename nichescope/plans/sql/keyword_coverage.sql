-- uses: matched_competitors
SELECT grouping(strategy_segment) = 1 AS is_total, coalesce(strategy_segment, 'all') AS strategy_segment,
    count(*) AS video_count, count(*) FILTER (WHERE names_footage) AS footage_count,
    avg(names_footage::INTEGER) AS footage_share
FROM matched_competitors
GROUP BY ROLLUP (matched_competitors.strategy_segment)
