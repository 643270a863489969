-- uses: eligible_competitors
SELECT strategy_segment, video_type, count(*) AS video_count,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticity,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared,
    exp(intercept + elasticity * ln(201)) AS views_at_201
FROM (
    SELECT *, ln(channel_subscriber_count) AS x, ln(view_count) AS y
    FROM eligible_competitors
    WHERE view_count > 0 AND channel_subscriber_count > 0
)
GROUP BY strategy_segment, video_type
