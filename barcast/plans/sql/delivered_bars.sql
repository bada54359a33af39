-- NaN is found by its text: Parquet statistics may leave it out, and DuckDB then takes isnan() for always false.
SELECT seq, ticker, trade_date,
       if(COLUMNS('_price')::TEXT LIKE '%nan', NULL, COLUMNS('_price')),
       volume,
       if(COLUMNS('dividends|stock_splits')::TEXT LIKE '%nan', NULL, COLUMNS('dividends|stock_splits')),
       fetched_at
FROM daily_bars
