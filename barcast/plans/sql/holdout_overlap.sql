-- uses: request_indicators, serving_bundles
SELECT request_id, ticker, min(trade_date) AS holdout_start, max(trade_date) AS holdout_end, count(*) AS holdout_rows,
       if(train_start IS NULL OR train_end IS NULL, NULL,
          count(*) FILTER (trade_date BETWEEN train_start AND train_end)) AS overlap_rows,
       overlap_rows > 0 AS overlaps_training
FROM request_indicators JOIN serving_bundles USING (ticker)
WHERE split = 'test' AND feature_rows >= 30
GROUP BY request_id, ticker, train_start, train_end
