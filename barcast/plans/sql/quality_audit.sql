-- uses: kept_bars
SELECT ticker, sum(copies)::BIGINT AS raw_rows, sum(if(copies > 1, copies, 0))::BIGINT AS duplicate_rows,
       duplicate_rows // 2 AS duplicate_pairs, raw_rows - count(*) AS rows_removed,
       count(*) FILTER (is_missing) AS missing_rows, count(*) FILTER (has_bad_price) AS invalid_price_rows,
       count(*) FILTER (has_bad_volume) AS invalid_volume_rows, count(*) FILTER (has_bad_range) AS invalid_hl_rows,
       missing_rows + invalid_price_rows + invalid_volume_rows + invalid_hl_rows = 0 AS passed
FROM kept_bars
GROUP BY ticker
