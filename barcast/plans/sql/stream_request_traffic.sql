-- uses: checked_requests
SELECT received_at::DATE AS request_day, count(*) AS requests, count(*) FILTER (is_valid) AS valid_requests,
       count(*) FILTER (list_contains(errors, 'missing_ticker')) AS missing_ticker,
       count(*) FILTER (list_contains(errors, 'unsupported_ticker')) AS unsupported_ticker,
       count(*) FILTER (list_contains(errors, 'bad_date_format')) AS bad_date_format,
       count(*) FILTER (list_contains(errors, 'start_not_before_end')) AS start_not_before_end,
       count(*) FILTER (list_contains(errors, 'end_in_future')) AS end_in_future,
       count(*) FILTER (list_contains(errors, 'range_too_short')) AS range_too_short
FROM checked_requests
GROUP BY request_day
