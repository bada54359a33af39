-- uses: training_statistics
SELECT ticker, feature, feature_no, train_rows, mean_value, if(is_constant, 1, deviation) AS scale_value
FROM training_statistics WHERE feature != 'target'
