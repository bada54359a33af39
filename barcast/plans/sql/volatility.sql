-- uses: ticker_indicators
SELECT ticker, trade_date, volatility FROM ticker_indicators
