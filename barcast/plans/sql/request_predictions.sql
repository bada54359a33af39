-- uses: request_indicators, serving_bundles
WITH to_score AS (
    SELECT series_id, trade_date, ticker, bundle_id, features, target AS actual
    FROM request_indicators JOIN serving_bundles USING (ticker)
    WHERE split = 'test' AND feature_rows >= 30
)
SELECT series_id AS request_id, ticker, trade_date, actual, model, model_order, predicted
FROM to_score JOIN ($prediction_formulas) USING (series_id, trade_date)
