-- uses: kept_bars
WITH series AS (
    SELECT run_id AS series_id, * FROM training_requests JOIN kept_bars USING (ticker)
    WHERE start_date <= trade_date AND trade_date < end_date
)
SELECT * FROM ($indicator_formulas)
