-- uses: delivered_bars
SELECT *,
       count(*) OVER (PARTITION BY ticker, trade_date) AS copies,
       open_price + high_price + low_price + close_price + volume + dividends + stock_splits IS NULL AS is_missing,
       coalesce(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, false) AS has_bad_price,
       coalesce(volume <= 0, false) AS has_bad_volume,
       coalesce(high_price < low_price, false) AS has_bad_range
FROM delivered_bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY seq) = 1
