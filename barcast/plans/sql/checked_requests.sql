WITH cleaned AS (
    SELECT DISTINCT request_id, received_at,
           regexp_replace(coalesce(ticker, ''), '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS ticker,
           regexp_replace(coalesce(start_date, ''), '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS start_date,
           regexp_replace(coalesce(end_date, ''), '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS end_date
    FROM forecast_requests
), parsed AS (
    SELECT request_id, ticker,
           if(regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?') AND start_date >= '0001',
              try_cast(start_date AS DATE), NULL) AS start_date,
           if(regexp_full_match(end_date, '\d{4}-\d\d?-\d\d?') AND end_date >= '0001',
              try_cast(end_date AS DATE), NULL) AS end_date,
           received_at, ticker != '' AND ticker IN (SELECT ticker FROM ticker_universe) AS is_listed
    FROM cleaned
)
SELECT *,
       CASE WHEN ticker = '' THEN ['missing_ticker'] WHEN is_listed THEN [] ELSE ['unsupported_ticker'] END
       || CASE WHEN start_date IS NULL OR end_date IS NULL THEN ['bad_date_format']
               ELSE if(start_date >= end_date, ['start_not_before_end'], [])
                    || if(end_date > received_at::DATE, ['end_in_future'], [])
                    || if(end_date - start_date < 30, ['range_too_short'], []) END AS errors,
       coalesce(array_to_string(errors, '. '), '') AS message, len(errors) = 0 AS is_valid
FROM parsed
