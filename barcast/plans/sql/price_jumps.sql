-- uses: kept_bars
WITH RECURSIVE closes AS (
    SELECT ticker, trade_date, close_price, row_number() OVER days AS close_no,
           lag(if(close_price > 0, close_price, NULL) IGNORE NULLS) OVER days AS base,
           lead(close_price) OVER days AS next_close, close_price / base - 1 AS returns,
           abs(close_price - base) / greatest(close_price, base) AS distance, close_price * stock_splits AS unsplit,
           coalesce(stock_splits > 0 AND abs(unsplit - base) / greatest(unsplit, base) < distance / 2, false) AS is_split
    FROM kept_bars WHERE close_price IS NOT NULL
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
), scaled AS (
    SELECT *, if(count(returns) OVER recent = 20, 0.6745 * returns / nullif(median(abs(returns)) OVER recent, 0), NULL) AS deviations
    FROM closes
    WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), moves AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS move_no,
           {'no': move_no, 'place': close_no, 'origin': base, 'size': distance} AS move
    FROM scaled WHERE abs(returns) > 0.1 AND coalesce(abs(deviations) > 6, true)
), walked AS (
    SELECT *, NULL::BIGINT AS undone, if(is_split, [], [move]) AS open_moves FROM moves WHERE move_no = 1
    UNION ALL
    SELECT * EXCLUDE (before), CASE WHEN undone IS NOT NULL THEN [] WHEN is_split THEN before ELSE before || [move] END
    FROM (
        SELECT m.*, list_min([
                   o.no FOR o IN w.open_moves
                   IF NOT m.is_split AND m.close_no - o.place <= 5
                      AND abs(m.close_price - o.origin) / greatest(m.close_price, o.origin) < o.size / 2
               ]) AS undone, w.open_moves AS before
        FROM walked AS w JOIN moves AS m ON m.ticker = w.ticker AND m.move_no = w.move_no + 1
    )
)
SELECT ticker, trade_date, close_price, returns, deviations,
       CASE WHEN is_split THEN 'split'
            WHEN min(undone) OVER (PARTITION BY ticker ORDER BY move_no DESC) <= move_no
                 OR abs(next_close - base) / greatest(next_close, base) < distance / 2 THEN 'reverted'
            WHEN next_close IS NULL OR close_no = 2 THEN 'unconfirmed' ELSE 'lasting' END AS kind
FROM walked
QUALIFY undone IS NULL
