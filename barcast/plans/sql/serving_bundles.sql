-- uses: described_bundles
SELECT ticker, bundle_id, saved_at, train_start, train_end, scaler, models
FROM described_bundles WHERE age = 1 AND status = 'usable'
