-- uses: request_indicators, serving_bundles
WITH to_score AS (
    SELECT series_id, trade_date, bundle_id, features
    FROM request_indicators JOIN serving_bundles USING (ticker)
    WHERE target_date IS NULL AND list_count(features) = 18
)
SELECT series_id AS request_id, model, trade_date, predicted FROM ($prediction_formulas)
