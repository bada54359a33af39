-- uses: ticker_indicators
SELECT ticker, trade_date, price_delta, returns FROM ticker_indicators
