-- uses: ticker_indicators
SELECT ticker, trade_date, row_no, split FROM ticker_indicators WHERE complete
