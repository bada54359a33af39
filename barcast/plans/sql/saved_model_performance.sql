-- uses: ticker_predictions
SELECT ticker, model, count(*) AS test_rows, avg((predicted - actual) ** 2) AS mse,
       if(min(actual) = max(actual), NULL, 1 - mse / var_pop(actual)) AS r2,
       row_number() OVER (PARTITION BY ticker ORDER BY mse, model_order)::INT AS model_rank
FROM ticker_predictions WHERE split = 'test'
GROUP BY ticker, model, model_order
