-- The indicators and target of every row of `series`, whose series are told apart by series_id.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER history AS bar_no,
           close_price - lag(close_price) OVER history AS price_delta,
           last_value(close_price IGNORE NULLS) OVER history AS filled_close,
           lead(close_price) OVER history AS target, lead(trade_date) OVER history AS target_date
    FROM series
    WINDOW history AS (PARTITION BY series_id ORDER BY trade_date)
), averages (series_id, bar_no, gap, ema12, ema26, signal_line) AS (
    SELECT series_id, bar_no, 1, close_price, close_price, close_price - close_price FROM numbered WHERE bar_no = 1
    UNION ALL
    SELECT bar.series_id, bar.bar_no, if(close_price IS NULL, gap + 1, 1),
           CASE WHEN close_price IS NULL THEN ema12 WHEN ema12 IS NULL THEN close_price
                ELSE (pow(11 / 13, gap) * ema12 + 2 / 13 * close_price) / (pow(11 / 13, gap) + 2 / 13) END AS fast,
           CASE WHEN close_price IS NULL THEN ema26 WHEN ema26 IS NULL THEN close_price
                ELSE (pow(25 / 27, gap) * ema26 + 2 / 27 * close_price) / (pow(25 / 27, gap) + 2 / 27) END AS slow,
           0.8 * coalesce(signal_line, 0) + 0.2 * (fast - slow)
    FROM averages JOIN numbered AS bar ON bar.series_id = averages.series_id AND bar.bar_no = averages.bar_no + 1
), rolled AS (
    SELECT *, filled_close / nullif(lag(filled_close) OVER history, 0) - 1 AS returns, ema12 - ema26 AS macd,
           if(count(close_price) OVER last5 = 5, avg(close_price) OVER last5, NULL) AS ma5,
           if(count(close_price) OVER last20 = 20, avg(close_price) OVER last20, NULL) AS ma20,
           if(count(close_price) OVER last50 = 50, avg(close_price) OVER last50, NULL) AS ma50,
           if(count(close_price) OVER last20 = 20, stddev_samp(close_price) OVER last20, NULL) AS bb_std,
           if(count(volume) OVER last5 = 5, avg(volume) OVER last5, NULL) AS volume_ma5,
           if(count(volume) OVER last20 = 20, avg(volume) OVER last20, NULL) AS volume_ma20,
           if(bar_no >= 14, avg(if(price_delta > 0, price_delta, 0)) OVER last14, NULL) AS avg_gain,
           if(bar_no >= 14, avg(if(price_delta < 0, -price_delta, 0)) OVER last14, NULL) AS avg_loss
    FROM numbered JOIN averages USING (series_id, bar_no)
    WINDOW history AS (PARTITION BY series_id ORDER BY trade_date),
           last5 AS (history ROWS 4 PRECEDING), last14 AS (history ROWS 13 PRECEDING),
           last20 AS (history ROWS 19 PRECEDING), last50 AS (history ROWS 49 PRECEDING)
), derived AS (
    SELECT *, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi, ma20 AS bb_middle,
           ma20 + 2 * bb_std AS bb_upper, ma20 - 2 * bb_std AS bb_lower, bb_std / nullif(ma20, 0) AS volatility,
           [open_price, high_price, low_price, close_price, volume, returns, ma5, ma20, ma50, rsi, macd, signal_line,
            bb_middle, bb_upper, bb_lower, volume_ma5, volume_ma20, volatility] AS features,
           list_count(features || [target, dividends, stock_splits]) = 21 AS complete
    FROM rolled
)
SELECT *, count(*) FILTER (complete) OVER (PARTITION BY series_id ORDER BY trade_date) AS row_no,
       count(*) FILTER (complete) OVER (PARTITION BY series_id) AS feature_rows,
       CASE WHEN NOT complete THEN NULL WHEN row_no > feature_rows - ceil(feature_rows / 5) THEN 'test'
            ELSE 'train' END AS split
FROM derived
