-- uses: ticker_indicators
SELECT ticker, trade_date, avg_gain, avg_loss, rsi FROM ticker_indicators
