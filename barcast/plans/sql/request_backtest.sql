-- uses: request_predictions
SELECT request_id, model, ticker, count(*) AS holdout_rows, avg((predicted - actual) ** 2) AS mse,
       if(min(actual) = max(actual), NULL, 1 - mse / var_pop(actual)) AS r2,
       row_number() OVER (PARTITION BY request_id ORDER BY mse, model_order)::INT AS model_rank
FROM request_predictions
GROUP BY request_id, ticker, model, model_order
