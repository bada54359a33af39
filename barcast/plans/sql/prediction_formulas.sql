-- Each saved model's prediction for the rows of `to_score`, which are told apart by series_id and trade_date.
WITH RECURSIVE projected AS MATERIALIZED (
    SELECT series_id, trade_date, bundle_id,
           [list_dot_product(axis, [(features[i] - scaler.means[i]) / scaler.scales[i] FOR i IN range(1, 19)])
            FOR axis IN pca.components] AS z
    FROM to_score JOIN saved_bundles USING (bundle_id)
), ensembles AS (
    SELECT bundle_id, 1 AS model_order, boosted_depthwise.trees FROM saved_bundles
    UNION ALL SELECT bundle_id, 2, boosted_leafwise.trees FROM saved_bundles
    UNION ALL SELECT bundle_id, 4, random_forest.trees FROM saved_bundles
), nodes AS MATERIALIZED (
    SELECT * EXCLUDE (tree), generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree) AS node
    FROM (SELECT * EXCLUDE (trees), generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM ensembles)
), walk AS (
    SELECT projected.*, model_order, tree_no, node FROM projected JOIN nodes USING (bundle_id) WHERE node_no = 0
    UNION ALL
    SELECT walk.* REPLACE (nodes.node AS node)
    FROM walk JOIN nodes
      ON nodes.bundle_id = walk.bundle_id AND nodes.model_order = walk.model_order AND nodes.tree_no = walk.tree_no
     AND nodes.node_no = if(z[walk.node.axis + 1] <= walk.node.threshold, walk.node.le_node, walk.node.gt_node)
), neighbours AS (
    SELECT bundle_id, generate_subscripts(knn.points, 1) AS point_no, unnest(knn.points) AS point,
           unnest(knn.targets) AS target
    FROM saved_bundles
), support AS (
    SELECT bundle_id, svr.gamma, unnest(svr.points) AS point, unnest(svr.weights) AS weight FROM saved_bundles
), terms AS (
    SELECT series_id, trade_date, model_order, if(model_order = 4, avg(node.leaf), sum(node.leaf)) AS term
    FROM walk GROUP BY series_id, trade_date, model_order
    UNION ALL
    SELECT series_id, trade_date, 3, target / 5 FROM projected JOIN neighbours USING (bundle_id)
    QUALIFY row_number() OVER (PARTITION BY series_id, trade_date ORDER BY list_distance(z, point), point_no) <= 5
    UNION ALL
    SELECT series_id, trade_date, 5, weight * exp(-gamma * list_distance(z, point) ** 2)
    FROM projected JOIN support USING (bundle_id)
    UNION ALL
    SELECT series_id, trade_date, unnest([1, 2, 5, 6]),
           unnest([boosted_depthwise.intercept, boosted_leafwise.intercept, svr.intercept,
                   ridge.intercept + list_dot_product(ridge.weights, z)])
    FROM projected JOIN saved_bundles USING (bundle_id)
)
SELECT series_id, trade_date, model_order,
       ['boosted_depthwise', 'boosted_leafwise', 'knn', 'random_forest', 'svr', 'ridge'][model_order] AS model,
       fsum(term) AS predicted
FROM terms WHERE term IS NOT NULL
GROUP BY series_id, trade_date, model_order
