SELECT *,
       [name FOR name IN [if(boosted_depthwise IS NULL, NULL, 'boosted_depthwise'),
                          if(boosted_leafwise IS NULL, NULL, 'boosted_leafwise'), if(knn IS NULL, NULL, 'knn'),
                          if(random_forest IS NULL, NULL, 'random_forest'), if(svr IS NULL, NULL, 'svr'),
                          if(ridge IS NULL, NULL, 'ridge')] IF name IS NOT NULL] AS models,
       CASE WHEN scaler IS NULL OR pca IS NULL THEN 'no_preprocessing' WHEN models = [] THEN 'no_models'
            ELSE 'usable' END AS status,
       row_number() OVER (PARTITION BY ticker ORDER BY saved_at DESC, bundle_id DESC) AS age,
       count(*) OVER (PARTITION BY ticker) AS saves
FROM saved_bundles
