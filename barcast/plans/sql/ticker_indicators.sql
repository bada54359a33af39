-- uses: kept_bars
WITH series AS (SELECT ticker AS series_id, * FROM kept_bars)
SELECT * FROM ($indicator_formulas)
