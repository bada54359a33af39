-- uses: request_indicators, serving_bundles
SELECT request_id, ticker, coalesce(len(models), 0)::INT AS model_count, count(trade_date) AS bar_count,
       count(split) AS feature_rows,
       CASE WHEN models IS NULL THEN 'model_not_found' WHEN count(trade_date) = 0 THEN 'no_data'
            WHEN count(split) < 30 THEN 'insufficient_history' ELSE 'ok' END AS status
FROM checked_requests LEFT JOIN serving_bundles USING (ticker) LEFT JOIN request_indicators USING (request_id, ticker)
WHERE is_valid
GROUP BY request_id, ticker, models
