-- The status and forecast of every series in `series`, whose rows name their usable bundle.
WITH enriched AS MATERIALIZED ($indicator_formulas), to_score AS (
    SELECT series_id, trade_date, bundle_id, features, target FROM enriched WHERE split = 'test' AND feature_rows >= 30
), winners AS (
    SELECT series_id, bundle_id, model AS best_model, max(trade_date) AS feature_date,
           arg_max(predicted, trade_date) AS next_day_prediction
    FROM to_score JOIN ($prediction_formulas) USING (series_id, trade_date)
    GROUP BY series_id, bundle_id, model, model_order
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY avg((predicted - target) ** 2), model_order) = 1
)
SELECT series_id, if(feature_rows < 30, 'insufficient_history', 'ok') AS status, winners.* EXCLUDE (series_id),
       if(feature_rows < 30, NULL, close_price) AS current_price,
       round(100 * (next_day_prediction - current_price) / nullif(current_price, 0), 2) + 0 AS change_pct,
       CASE WHEN change_pct >= 0 THEN 'positive' WHEN change_pct < 0 THEN 'negative' END AS direction
FROM enriched LEFT JOIN winners USING (series_id)
WHERE target_date IS NULL
