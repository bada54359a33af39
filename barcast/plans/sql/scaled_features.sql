-- uses: scaler_fit
WITH scaled AS (
    SELECT ticker, trade_date, split, list((value - mean_value) / scale_value ORDER BY feature_no) AS z
    FROM feature_values JOIN scaler_fit USING (ticker, feature_no)
    GROUP BY ALL
)
SELECT ticker, trade_date, scaled.split,
       z[1] AS open_price, z[2] AS high_price, z[3] AS low_price, z[4] AS close_price, z[5] AS volume,
       z[6] AS returns, z[7] AS ma5, z[8] AS ma20, z[9] AS ma50, z[10] AS rsi,
       z[11] AS macd, z[12] AS signal_line, z[13] AS bb_middle, z[14] AS bb_upper, z[15] AS bb_lower,
       z[16] AS volume_ma5, z[17] AS volume_ma20, z[18] AS volatility, target
FROM scaled JOIN ticker_indicators USING (ticker, trade_date)
