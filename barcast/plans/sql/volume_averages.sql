-- uses: ticker_indicators
SELECT ticker, trade_date, volume, volume_ma5, volume_ma20 FROM ticker_indicators
