-- uses: saved_model_scores
SELECT ticker, model, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS scored_rows,
       avg((predicted - actual) ** 2) AS mse, avg(abs(predicted - actual)) AS mae
FROM saved_model_scores JOIN serving_bundles USING (ticker)
WHERE train_end IS NULL OR trade_date > train_end
GROUP BY ALL
