-- uses: described_bundles
SELECT ticker, status, saves, bundle_id, models, len(pca.components)::INT AS components,
       list_sum(pca.explained) AS explained_variance
FROM described_bundles WHERE age = 1
UNION ALL
SELECT DISTINCT ticker, 'no_bundle', 0, NULL, [], NULL, NULL FROM ticker_universe ANTI JOIN saved_bundles USING (ticker)
