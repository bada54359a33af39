-- uses: serving_bundles, quality_audit, chronological_split
SELECT ticker, if(saved_at IS NULL, 'no_usable_bundle', 'new_data') AS reason,
       count(seq) FILTER (saved_at IS NULL OR fetched_at > saved_at) AS new_bars,
       ticker IN (SELECT ticker FROM chronological_split JOIN quality_audit USING (ticker)
                  WHERE passed AND split = 'train' AND row_no = 5) AS can_train
FROM (SELECT DISTINCT ticker FROM ticker_universe)
LEFT JOIN serving_bundles USING (ticker)
LEFT JOIN kept_bars USING (ticker)
GROUP BY ticker, saved_at
HAVING saved_at IS NULL OR new_bars > 0
