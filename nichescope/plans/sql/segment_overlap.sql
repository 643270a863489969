-- uses: clean_competitor
SELECT video_id, list(strategy_segment ORDER BY strategy_segment) AS segments, count(*) AS segment_count,
    list_has_all(segments, ['own_strategy', 'mainstream']) AS in_both_strategies
FROM clean_competitor
GROUP BY video_id
HAVING count(*) > 1
