-- uses: file_lines
SELECT file_id, opened_files.ticker, status, count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'bad_field_count') AS bad_field_count,
       count(*) FILTER (verdict = 'bad_date') AS bad_date,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'good') AS good_lines,
       min(trade_date) FILTER (verdict = 'good') AS first_date,
       max(trade_date) FILTER (verdict = 'good') AS last_date
FROM opened_files LEFT JOIN file_lines USING (file_id)
GROUP BY ALL
