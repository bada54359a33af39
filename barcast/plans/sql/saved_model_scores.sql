-- uses: ticker_predictions
SELECT ticker, trade_date, model, actual, predicted FROM ticker_predictions WHERE split IS NOT NULL
