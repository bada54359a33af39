WITH series AS (
    SELECT ticker, trade_date, volume,
           if(COLUMNS('_price|dividends|stock_splits')::TEXT LIKE '%nan', NULL, COLUMNS('_price|dividends|stock_splits'))
    FROM exchange_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY seq) = 1
), events AS (
    SELECT *, if(stock_splits > 0, stock_splits, 1) AS s,
           1 - dividends * s / lag(if(close_price > 0, close_price, NULL) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date) AS d
    FROM series
), factors AS (
    SELECT *, coalesce(product(s) OVER later, 1) AS split_factor,
           coalesce(product(if(d > 0 AND d < 1, d, 1) / s) OVER later, 1) AS price_factor
    FROM events
    WINDOW later AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT ticker, trade_date, COLUMNS('_price') * price_factor, volume * split_factor AS volume,
       dividends / split_factor AS dividends, stock_splits, split_factor, price_factor
FROM factors
