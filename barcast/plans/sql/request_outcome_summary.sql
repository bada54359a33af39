-- uses: request_status
WITH outcomes AS (
    SELECT if(is_listed, ticker, '(unsupported)') AS ticker_group, coalesce(status, 'invalid_request') AS status,
           received_at::DATE AS day
    FROM checked_requests LEFT JOIN request_status USING (request_id, ticker)
)
SELECT ticker_group, status, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY ticker_group) AS share,
       min(day) AS first_day, max(day) AS last_day
FROM outcomes
GROUP BY ticker_group, status
