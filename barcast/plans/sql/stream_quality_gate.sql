-- uses: quality_audit
SELECT * EXCLUDE (duplicate_pairs, rows_removed) FROM quality_audit
