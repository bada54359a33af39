-- uses: ticker_indicators
SELECT ticker, count(*) AS bar_count, count(*) FILTER (bar_no < 50) AS warm_up_rows,
       count(*) FILTER (bar_no >= 50 AND is_missing) AS missing_input_rows,
       count(*) FILTER (bar_no >= 50 AND NOT is_missing AND list_count(features) < 18) AS null_indicator_rows,
       count(*) FILTER (NOT is_missing AND list_count(features) = 18 AND target IS NULL) AS no_target_rows,
       count(*) FILTER (complete) AS feature_rows
FROM ticker_indicators
GROUP BY ticker
