-- uses: delivered_bars
SELECT ticker, trade_date, count(*) AS copies,
       count(DISTINCT (open_price, high_price, low_price, close_price, volume, dividends, stock_splits)) AS versions,
       min(seq) AS kept_seq, first(close_price ORDER BY seq) AS kept_close,
       min(close_price) AS min_close, max(close_price) AS max_close
FROM delivered_bars
GROUP BY ticker, trade_date
HAVING count(*) > 1
