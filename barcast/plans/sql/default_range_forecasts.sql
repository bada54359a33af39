-- uses: kept_bars, serving_bundles
WITH dated AS (
    SELECT DISTINCT ticker, (SELECT max(trade_date) + 1 FROM daily_bars) AS end_date FROM ticker_universe
), requests AS (
    SELECT ticker AS series_id, ticker, bundle_id, end_date,
           (end_date - INTERVAL 1 YEAR)::DATE + (strftime(end_date, '%m-%d') = '02-29')::INT AS start_date
    FROM dated LEFT JOIN serving_bundles USING (ticker)
), series AS (
    SELECT * FROM requests JOIN kept_bars USING (ticker) WHERE bundle_id IS NOT NULL AND trade_date >= start_date
)
SELECT ticker, start_date, end_date,
       if(requests.bundle_id IS NULL, 'model_not_found', coalesce(status, 'no_data')) AS status,
       forecasts.* EXCLUDE (series_id, status, bundle_id)
FROM requests LEFT JOIN ($forecast_formulas) AS forecasts USING (series_id)
