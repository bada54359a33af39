-- uses: ticker_indicators
SELECT ticker, trade_date, ema12, ema26, macd, signal_line FROM ticker_indicators
