-- uses: request_backtest
SELECT request_id, model, trade_date, ticker, model_rank, actual, predicted
FROM request_predictions JOIN request_backtest USING (request_id, model, ticker)
WHERE model_rank <= 3
