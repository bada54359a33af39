-- uses: answer_forecast_requests, forward_predictions
WITH forecasts AS (
    SELECT answers.request_id, ticker, if(status = 'ok' AND predicted IS NULL, 'incomplete_last_bar', status) AS status,
           best_model, best_mse, trade_date AS feature_date, predicted AS next_day_prediction, current_price
    FROM answer_forecast_requests AS answers
    LEFT JOIN forward_predictions AS forward ON forward.request_id = answers.request_id AND model = best_model
)
SELECT *, round(100 * (next_day_prediction - current_price) / nullif(current_price, 0), 2) + 0 AS change_pct,
       CASE WHEN change_pct >= 0 THEN 'positive' WHEN change_pct < 0 THEN 'negative' END AS direction
FROM forecasts
