-- uses: ticker_indicators, serving_bundles
WITH to_score AS (
    SELECT series_id, trade_date, bundle_id, features, split, close_price, target AS actual
    FROM ticker_indicators JOIN serving_bundles USING (ticker)
    WHERE list_count(features) = 18
)
SELECT series_id AS ticker, trade_date, split, close_price, actual, model, model_order, predicted
FROM to_score JOIN ($prediction_formulas) USING (series_id, trade_date)
