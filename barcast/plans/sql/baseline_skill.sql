-- uses: ticker_predictions
SELECT ticker, model, count(*) AS test_rows, avg((predicted - actual) ** 2) AS mse,
       avg((close_price - actual) ** 2) AS naive_mse, mse / nullif(naive_mse, 0) AS mse_ratio,
       count(*) FILTER ((predicted >= close_price) = (actual >= close_price)) / count(*) AS hit_rate
FROM ticker_predictions WHERE split = 'test'
GROUP BY ticker, model
