-- uses: matched_competitors
SELECT strategy_segment,
    if(names_own, if(names_mainstream, 'both', 'own_strategy'), if(names_mainstream, 'mainstream', 'neither'))
        AS title_strategy,
    count(*) AS video_count, count(*) FILTER (WHERE names_skill) AS skill_count,
    count(*) / sum(count(*)) OVER (PARTITION BY strategy_segment) AS segment_share
FROM matched_competitors
GROUP BY strategy_segment, title_strategy
