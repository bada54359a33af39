-- uses: ticker_indicators
SELECT ticker, trade_date, split, unnest(range(1, 20))::INT AS feature_no, unnest(features || [target]) AS value,
       unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume',
               'returns', 'ma5', 'ma20', 'ma50', 'rsi',
               'macd', 'signal_line', 'bb_middle', 'bb_upper', 'bb_lower', 'volume_ma5', 'volume_ma20', 'volatility',
               'target']) AS feature
FROM ticker_indicators WHERE complete
