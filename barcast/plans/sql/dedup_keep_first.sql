-- uses: kept_bars
SELECT ticker, trade_date, seq, open_price, high_price, low_price, close_price, volume, dividends, stock_splits, copies
FROM kept_bars
