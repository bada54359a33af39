-- uses: opened_files
WITH numbered AS (
    SELECT file_id, landed_at, ticker, header, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM opened_files WHERE status = 'read'
), texts AS (
    SELECT *, string_split(line, ',') AS fields,
           fields[list_position(header, 'Date')][:10] AS day_text,
           fields[list_position(header, 'Volume')] AS volume_text,
           [if(list_contains(header, name), fields[list_position(header, name)], '0')
            FOR name IN ['Open', 'High', 'Low', 'Close', 'Dividends', 'Stock Splits']] AS decimals
    FROM numbered WHERE line_no > 1 AND line != ''
), typed AS (
    SELECT *, [try_cast(nullif(text, 'NaN') AS DOUBLE) FOR text IN decimals] AS numbers,
           [text IN ('', 'NaN') OR (regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                    AND coalesce(isfinite(try_cast(text AS DOUBLE)), false))
            FOR text IN decimals] AS sound
    FROM texts
)
SELECT file_id, line_no, ticker, try_cast(day_text AS DATE) AS trade_date,
       numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS close_price,
       if(regexp_full_match(volume_text, '[+-]?\d+'), try_cast(volume_text AS BIGINT), NULL) AS volume,
       numbers[5] AS dividends, numbers[6] AS stock_splits, landed_at,
       CASE WHEN len(fields) != len(header) THEN 'bad_field_count'
            WHEN NOT regexp_full_match(day_text, '\d{4}-\d\d-\d\d') OR trade_date IS NULL
              OR day_text < '0001' THEN 'bad_date'
            WHEN list_contains(sound, false) OR (volume IS NULL AND volume_text NOT IN ('', 'NaN')) THEN 'bad_number'
            ELSE 'good' END AS verdict
FROM typed
