WITH days AS (
    SELECT DISTINCT ticker, trade_date, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM daily_bars
)
SELECT ticker, trade_date AS before_date, lead(trade_date) OVER history AS after_date,
       lead(day_no) OVER history - day_no - 1 AS missed_days
FROM days
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY missed_days > 0
