-- uses: kept_bars
WITH cells AS (
    SELECT ticker, trade_date, column_name, cell,
           count(cell) OVER (PARTITION BY ticker, column_name ORDER BY trade_date) AS values_so_far
    FROM kept_bars
    UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (open_price, high_price, low_price, close_price, volume, dividends, stock_splits))
), nulls AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, column_name, values_so_far) AS run FROM cells WHERE cell IS NULL
)
SELECT ticker, column_name, count(*) AS missing_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       max(run) AS longest_run
FROM nulls
GROUP BY ticker, column_name
