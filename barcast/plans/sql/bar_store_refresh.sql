-- uses: delivered_bars
WITH versions AS (
    SELECT *, (open_price, high_price, low_price, close_price, volume, dividends, stock_splits) AS bar
    FROM delivered_bars
)
SELECT ticker, trade_date, seq, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
       bar IS DISTINCT FROM first(bar) OVER (PARTITION BY ticker, trade_date ORDER BY seq) AS restated
FROM versions
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, seq) = 1
