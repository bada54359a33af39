-- uses: checked_requests, described_bundles, delivered_bars
WITH requests AS (
    SELECT request_id AS series_id, request.*, if(status = 'usable', bundle_id, NULL) AS bundle_id
    FROM checked_requests AS request
    LEFT JOIN described_bundles AS bundle ON bundle.ticker = request.ticker AND saved_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY age) = 1
), series AS (
    SELECT series_id, bundle_id, delivered_bars.* FROM requests JOIN delivered_bars USING (ticker)
    WHERE is_valid AND bundle_id IS NOT NULL AND fetched_at <= received_at
      AND start_date <= trade_date AND trade_date < end_date
    QUALIFY row_number() OVER (PARTITION BY series_id, trade_date ORDER BY seq) = 1
)
SELECT request_id, ticker,
       CASE WHEN NOT is_valid THEN 'invalid_request' WHEN requests.bundle_id IS NULL THEN 'model_not_found'
            ELSE coalesce(status, 'no_data') END AS status,
       forecasts.* EXCLUDE (series_id, status)
FROM requests LEFT JOIN ($forecast_formulas) AS forecasts USING (series_id)
