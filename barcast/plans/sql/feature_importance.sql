-- uses: saved_model_performance
WITH to_score AS (
    SELECT {'ticker': ticker, 'hidden': hidden} AS series_id, trade_date, bundle_id, target AS actual,
           [if(i = hidden, scaler.means[i], ticker_indicators.features[i]) FOR i IN range(1, 19)] AS features
    FROM ticker_indicators JOIN serving_bundles USING (ticker), range(1, 19) AS numbers(hidden)
    WHERE split = 'test'
), masked AS (
    SELECT series_id.ticker, series_id.hidden, model, avg((predicted - actual) ** 2) AS masked_mse
    FROM to_score JOIN ($prediction_formulas) USING (series_id, trade_date) GROUP BY ALL
)
SELECT ticker, model,
       ['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'returns', 'ma5', 'ma20', 'ma50', 'rsi', 'macd',
        'signal_line', 'bb_middle', 'bb_upper', 'bb_lower', 'volume_ma5', 'volume_ma20', 'volatility'][hidden] AS feature,
       test_rows, mse, masked_mse, masked_mse / nullif(mse, 0) AS mse_ratio
FROM masked JOIN saved_model_performance USING (ticker, model)
