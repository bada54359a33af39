-- uses: ticker_indicators
SELECT ticker, trade_date, close_price, target_date, target FROM ticker_indicators
