-- uses: file_lines
SELECT ticker, count(DISTINCT file_id) AS files, count(*) AS good_lines, count(DISTINCT trade_date) AS bar_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       first(close_price ORDER BY trade_date DESC, landed_at, file_id, line_no) AS last_close
FROM file_lines WHERE verdict = 'good'
GROUP BY ticker
