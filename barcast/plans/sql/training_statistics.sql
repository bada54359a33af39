-- uses: feature_values
SELECT ticker, feature, feature_no, count(*) AS train_rows, avg(value) AS mean_value, stddev_pop(value) AS deviation,
       deviation <= 1e-12 * abs(mean_value) AS is_constant
FROM feature_values WHERE split = 'train'
GROUP BY ticker, feature, feature_no
HAVING count(*) >= 5
