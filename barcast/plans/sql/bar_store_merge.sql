-- uses: kept_bars, file_lines
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
       NULL::BIGINT AS file_id
FROM kept_bars
UNION ALL
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits, file_id
FROM file_lines ANTI JOIN kept_bars USING (ticker, trade_date)
WHERE verdict = 'good'
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY landed_at, file_id, line_no) = 1
