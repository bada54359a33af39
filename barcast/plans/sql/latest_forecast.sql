-- uses: saved_model_performance, latest_indicators
SELECT ticker, model AS best_model, scored.trade_date AS feature_date, predicted AS next_day_prediction,
       last_bar.trade_date AS price_date, last_bar.close_price AS current_price,
       round(100 * (next_day_prediction - current_price) / nullif(current_price, 0), 2) + 0 AS change_pct,
       CASE WHEN change_pct >= 0 THEN 'positive' WHEN change_pct < 0 THEN 'negative' END AS direction
FROM ticker_predictions AS scored
JOIN saved_model_performance USING (ticker, model)
JOIN latest_indicators AS last_bar USING (ticker)
WHERE model_rank = 1
QUALIFY scored.trade_date = max(scored.trade_date) OVER (PARTITION BY ticker)
