-- uses: kept_bars
WITH series AS (
    SELECT ticker AS series_id, * FROM kept_bars
    WHERE ticker IN (SELECT ticker FROM ticker_universe) AND year(trade_date) BETWEEN 2021 AND 2024
    QUALIFY NOT bool_or(is_missing OR has_bad_price OR has_bad_volume OR has_bad_range) OVER (PARTITION BY ticker)
)
SELECT * FROM ($indicator_formulas)
