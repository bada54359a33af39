-- uses: request_status, request_top_series
WITH forecasts AS (
    SELECT request_id, model AS best_model, avg((predicted - actual) ** 2) AS best_mse, max(trade_date) AS feature_date,
           arg_max(predicted, trade_date) AS next_day_prediction
    FROM request_top_series WHERE model_rank = 1
    GROUP BY request_id, model
), priced AS (
    SELECT forecasts.*, close_price AS current_price
    FROM forecasts JOIN request_indicators USING (request_id) WHERE target_date IS NULL
)
SELECT request_id, ticker, coalesce(status, 'invalid_request') AS status, errors, priced.* EXCLUDE (request_id),
       round(100 * (next_day_prediction - current_price) / nullif(current_price, 0), 2) + 0 AS change_pct,
       CASE WHEN change_pct >= 0 THEN 'positive' WHEN change_pct < 0 THEN 'negative' END AS direction
FROM checked_requests LEFT JOIN request_status USING (request_id, ticker) LEFT JOIN priced USING (request_id)
