-- uses: ticker_indicators
SELECT ticker, trade_date, bb_middle, bb_std, bb_upper, bb_lower FROM ticker_indicators
