-- uses: ticker_indicators, quality_audit
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
       returns, ma5, ma20, ma50, rsi, macd, signal_line,
       bb_middle, bb_std, bb_upper, bb_lower, volume_ma5, volume_ma20, volatility, target
FROM ticker_indicators JOIN quality_audit USING (ticker)
WHERE passed
