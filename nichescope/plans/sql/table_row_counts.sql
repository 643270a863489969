-- uses: self_weekly strategy_comparison
SELECT 'raw.self_daily' AS table_name, count(*) AS row_count FROM self_daily_raw
UNION ALL SELECT 'raw.self_content', count(*) FROM self_content_raw
UNION ALL SELECT 'raw.competitor', count(*) FROM competitor_raw
UNION ALL SELECT 'clean.self_daily', count(*) FROM clean_self_daily
UNION ALL SELECT 'clean.self_content', count(*) FROM clean_self_content
UNION ALL SELECT 'clean.competitor', count(*) FROM clean_competitor
UNION ALL SELECT 'mart.self_weekly', count(*) FROM self_weekly
UNION ALL SELECT 'mart.competitor_segment', count(*) FROM competitor_segment
UNION ALL SELECT 'mart.strategy_comparison', count(*) FROM strategy_comparison
