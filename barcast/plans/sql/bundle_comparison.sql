-- uses: ticker_indicators, serving_bundles
WITH contenders AS (
    SELECT ticker, bundle_id, age = 1 AS is_current FROM described_bundles SEMI JOIN serving_bundles USING (ticker)
    WHERE status = 'usable'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY age) <= 2
), to_score AS (
    SELECT bundle_id AS series_id, contenders.*, trade_date, features, target
    FROM ticker_indicators JOIN contenders USING (ticker) WHERE split = 'test'
), winners AS (
    SELECT ticker, bundle_id, is_current, model, avg((predicted - target) ** 2) AS mse
    FROM to_score JOIN ($prediction_formulas) USING (series_id, trade_date)
    GROUP BY ticker, bundle_id, is_current, model, model_order
    QUALIFY row_number() OVER (PARTITION BY bundle_id ORDER BY mse, model_order) = 1
)
SELECT ticker, newer.bundle_id, newer.model AS best_model, newer.mse AS best_mse,
       older.bundle_id AS previous_bundle_id, older.model AS previous_model, older.mse AS previous_mse,
       newer.mse > older.mse * (1 + 1e-9) AS got_worse
FROM winners AS newer JOIN winners AS older USING (ticker)
WHERE newer.is_current AND NOT older.is_current
