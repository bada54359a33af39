-- uses: ticker_indicators
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume::DOUBLE AS volume,
       returns, ma5, ma20, ma50, rsi, macd, signal_line,
       bb_middle, bb_upper, bb_lower, volume_ma5, volume_ma20, volatility, target
FROM ticker_indicators WHERE complete
