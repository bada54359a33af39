-- uses: ticker_predictions
WITH positions AS (
    SELECT model, trade_date, actual / close_price - 1 AS gain, round(100 * (predicted - close_price) / close_price, 2) >= 0 AS is_held
    FROM ticker_predictions JOIN serving_bundles USING (ticker)
    WHERE split IS NOT NULL AND coalesce(trade_date > train_end, true) AND actual > 0 AND close_price > 0
), days AS (
    SELECT model, trade_date, count(*) AS tickers, count(*) FILTER (is_held) AS held,
           coalesce(avg(gain) FILTER (is_held), 0) AS strategy_return, avg(gain) AS market_return
    FROM positions GROUP BY ALL
), curves AS (
    SELECT *, product(1 + strategy_return) OVER so_far AS strategy_value, product(1 + market_return) OVER so_far AS market_value
    FROM days WINDOW so_far AS (PARTITION BY model ORDER BY trade_date)
)
SELECT *, 1 - strategy_value / greatest(1, max(strategy_value) OVER (PARTITION BY model ORDER BY trade_date)) AS drawdown
FROM curves
