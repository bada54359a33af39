-- uses: forward_forecasts, request_predictions
WITH errors AS (
    SELECT *, actual - predicted AS error, row_number() OVER days AS day_no,
           count(*) OVER (PARTITION BY request_id, model) AS day_count,
           abs((error - lag(error) OVER days) / nullif(lag(actual) OVER days, 0)) AS change
    FROM request_predictions
    WINDOW days AS (PARTITION BY request_id, model ORDER BY trade_date)
), picks AS (
    SELECT request_id, model, arg_max(error, day_no) AS last_error,
           list_sort(list(change) FILTER (day_no > least(day_count // 2, day_count - 4) AND change IS NOT NULL)) AS changes,
           (len(changes) + 1) * 0.8 AS place,
           sum(error ** 2) FILTER (day_no <= least(day_count // 2, day_count - 4)) AS squares
    FROM errors
    GROUP BY request_id, model, model_order
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY squares, model_order) = 1
), bands AS (
    SELECT *, predicted + last_error AS centre,
           abs(current_price) * (changes[floor(place)::INT] * (1 - place % 1) + changes[ceil(place)::INT] * (place % 1)) AS margin
    FROM picks JOIN forward_predictions USING (request_id, model) JOIN forward_forecasts USING (request_id)
)
SELECT request_id, ticker, model, feature_date, predicted AS next_day_prediction, centre AS corrected_prediction,
       centre - margin AS lower_bound, centre + margin AS upper_bound
FROM bands
