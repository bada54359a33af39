-- uses: feature_values, serving_bundles
WITH scaled AS (
    SELECT ticker, feature, (value - scaler.means[feature_no]) / scaler.scales[feature_no] AS z
    FROM feature_values JOIN serving_bundles USING (ticker)
    WHERE feature != 'target' AND (train_end IS NULL OR trade_date > train_end)
)
SELECT ticker, feature, count(*) AS row_count, avg(z) AS mean_scaled, stddev_pop(z) AS std_scaled,
       max(abs(z)) AS max_abs_scaled
FROM scaled
GROUP BY ticker, feature
