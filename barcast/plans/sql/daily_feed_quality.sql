-- uses: kept_bars
SELECT trade_date, sum(copies)::BIGINT AS raw_rows, count(*) AS tickers,
       count(*) FILTER (fetched_at::DATE > trade_date + 1) AS late_rows,
       count(*) FILTER (is_missing) AS missing_rows, count(*) FILTER (has_bad_price) AS invalid_price_rows,
       count(*) FILTER (has_bad_volume) AS invalid_volume_rows, count(*) FILTER (has_bad_range) AS invalid_hl_rows
FROM kept_bars
GROUP BY trade_date
