-- uses: kept_bars, adjusted_bars
WITH days AS (
    SELECT *, traded / provided AS ratio
    FROM (SELECT ticker, trade_date, close_price AS provided FROM kept_bars WHERE close_price > 0)
    FULL JOIN (SELECT ticker, trade_date, close_price AS traded FROM adjusted_bars WHERE close_price > 0)
    USING (ticker, trade_date)
), gaps AS (
    SELECT ticker, trade_date, round(abs(ratio / lag(ratio) OVER (PARTITION BY ticker ORDER BY trade_date) - 1), 9) AS gap
    FROM days WHERE ratio IS NOT NULL
)
SELECT ticker, count(ratio) AS common_days, count(provided) - common_days AS provider_only_days,
       count(traded) - common_days AS exchange_only_days, count(*) FILTER (gap > 0.01) AS disagreeing_moves,
       max(gap) AS worst_gap, last(trade_date ORDER BY gap, trade_date) FILTER (gap IS NOT NULL) AS worst_date
FROM days LEFT JOIN gaps USING (ticker, trade_date)
GROUP BY ticker
