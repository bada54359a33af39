-- uses: training_statistics
WITH train AS (
    SELECT * FROM feature_values JOIN training_statistics USING (ticker, feature, feature_no) WHERE split = 'train'
)
SELECT ticker, a.feature AS column_a, b.feature AS column_b,
       if(bool_or(a.is_constant OR b.is_constant), NULL, corr(a.value, b.value)) AS correlation
FROM train AS a JOIN train AS b USING (ticker, trade_date)
WHERE a.feature_no < b.feature_no
GROUP BY ALL
