-- uses: checked_requests, kept_bars
WITH series AS (
    SELECT request_id AS series_id, request_id, kept_bars.*
    FROM checked_requests JOIN kept_bars USING (ticker)
    WHERE is_valid AND start_date <= trade_date AND trade_date < end_date
)
SELECT * FROM ($indicator_formulas)
