-- uses: kept_bars
WITH offences AS (
    SELECT seq, 'Duplicates' AS issue_type FROM delivered_bars
    QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) > 1
    UNION ALL SELECT seq, 'Missing' FROM kept_bars WHERE is_missing
    UNION ALL SELECT seq, 'Invalid_Prices' FROM kept_bars WHERE has_bad_price
    UNION ALL SELECT seq, 'Invalid_Volume' FROM kept_bars WHERE has_bad_volume
    UNION ALL SELECT seq, 'Invalid_HL' FROM kept_bars WHERE has_bad_range
)
SELECT * EXCLUDE (fetched_at) FROM offences JOIN delivered_bars USING (seq)
