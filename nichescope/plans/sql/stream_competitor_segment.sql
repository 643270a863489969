-- uses: market_summary
SELECT * FROM market_summary
