-- uses: valid_competitor
SELECT *, min(collected_at) OVER (PARTITION BY video_id, strategy_segment) AS first_collected_at
FROM valid_competitor
QUALIFY row_number() OVER (
    PARTITION BY video_id, strategy_segment ORDER BY collected_at DESC NULLS LAST, row_no DESC) = 1
