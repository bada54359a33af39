-- uses: universe_bars
SELECT ticker, count(seq) AS raw_rows, count(DISTINCT trade_date) AS bar_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date, count(seq) > 0 AS has_data
FROM (SELECT DISTINCT ticker FROM ticker_universe) LEFT JOIN universe_bars USING (ticker)
GROUP BY ticker
