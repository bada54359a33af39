-- uses: ticker_indicators
SELECT ticker, trade_date, ma5, ma20, ma50 FROM ticker_indicators
