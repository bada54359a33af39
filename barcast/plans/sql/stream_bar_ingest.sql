-- uses: dedup_keep_first
SELECT * EXCLUDE (copies) FROM dedup_keep_first
