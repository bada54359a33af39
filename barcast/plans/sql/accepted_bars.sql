-- uses: quality_audit
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits
FROM kept_bars JOIN quality_audit USING (ticker)
WHERE passed
