-- uses: ticker_indicators
SELECT ticker, trade_date, bar_no AS bar_count, close_price, returns, ma5, ma20, ma50, rsi, macd, signal_line,
       bb_middle, bb_upper, bb_lower, volume_ma5, volume_ma20, volatility
FROM ticker_indicators
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
