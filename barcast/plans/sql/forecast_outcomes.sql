-- uses: answer_forecast_requests
SELECT request_id, answer.ticker, next_day_prediction, direction, trade_date AS outcome_date,
       close_price AS outcome_close, abs(next_day_prediction - close_price) AS abs_error,
       (direction = 'positive') = (close_price >= current_price) AS direction_right
FROM answer_forecast_requests AS answer
JOIN checked_requests USING (request_id)
LEFT JOIN kept_bars ON kept_bars.ticker = answer.ticker AND trade_date >= end_date
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY trade_date) = 1
