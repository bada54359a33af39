"""Select, summarize and flatten saved model bundles."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    count,
    desc,
    expr,
    last,
    lead,
    lit,
    row_number,
    to_date,
    when,
)

from barcast.functions.arrays import total
from barcast.functions.logic import all_matches, first_match
from barcast.learners.bundle_format import NODE_TYPE, trees_to_arrow, load_trees
from barcast.operators.bars import distinct_tickers
from barcast.schemas import MODELS, TREE_MODELS

NODE_FIELDS = {
    "axis": "int",
    "threshold": "double",
    "le_node": "int",
    "gt_node": "int",
    "leaf": "double",
}

# One small required field per bundle component. A null check on the component itself would read the entire struct.
PRESENCE_CHECK_FIELDS = {
    "scaler": "scaler.means",
    "pca": "pca.explained",
    **{model: f"{model}.intercept" for model in MODELS},
    "knn": "knn.targets",
    "random_forest": "get(random_forest.trees, 0).axis",
}
IS_PRESENT_SQL = {
    part: f"{field} IS NOT NULL" for part, field in PRESENCE_CHECK_FIELDS.items()
}


def with_bundle_status(bundles: DataFrame) -> DataFrame:
    """Add `models` (the model names) and `status` (`usable` or what is missing). Stored bundles already have both.

    Apply this before selecting bundles, so that steps that need only metadata do not read or shuffle model data.
    """
    if "models" in bundles.columns:
        return bundles
    is_present = dict(IS_PRESENT_SQL)
    if "packed" in bundles.schema["random_forest"].dataType.names:
        is_present["random_forest"] += " OR random_forest.packed IS NOT NULL"
    status = first_match(
        {
            "no_preprocessing": f"NOT ({is_present['scaler']} AND {is_present['pca']})",
            "usable": " OR ".join(is_present[model] for model in MODELS),
            "no_models": "true",
        }
    )
    return bundles.withColumns(
        {
            "status": status,
            "models": all_matches({model: is_present[model] for model in MODELS}),
        }
    )


def filter_usable_bundles(bundles: DataFrame) -> DataFrame:
    """Return the bundles that have a scaler, PCA and at least one model, with the `with_bundle_status` columns."""
    return with_bundle_status(bundles).filter("status = 'usable'")


def get_current_bundles(bundles: DataFrame) -> DataFrame:
    """Return each ticker's latest bundle, breaking ties by highest `bundle_id`. Spark drops most others before the shuffle."""
    recency_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("saved_at"), desc("bundle_id"))
    )
    return bundles.withColumn("age", recency_rank).filter("age = 1").drop("age")


def get_serving_bundles(bundles: DataFrame) -> DataFrame:
    """Return the usable current bundles, with the `with_bundle_status` columns. There is no fallback to older bundles."""
    return get_current_bundles(with_bundle_status(bundles)).filter("status = 'usable'")


def get_bundle_replacements(bundles: DataFrame) -> DataFrame:
    """Return `current_id` and the last usable `previous_id` for tickers with both a usable current and earlier bundle."""
    save_window = Window.partitionBy("ticker").orderBy("saved_at", "bundle_id")
    usable_id = expr("if(status = 'usable', bundle_id, NULL)")
    bundle_ids = with_bundle_status(bundles).select(
        "ticker",
        when(lead("bundle_id").over(save_window).isNull(), usable_id).alias(
            "current_id"
        ),
        last(usable_id, True)
        .over(save_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous_id"),
    )
    return bundle_ids.dropna()


def get_states_as_of(
    requests: DataFrame, bundles: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the point-in-time `bundle_id` and `as_of` (latest save or fetch time) per `ticker` and `received_at`.

    The state during a day depends only on that day's changes and the last change before it. Joining on
    ticker and day therefore avoids matching every request for a hot ticker against its entire history.
    """
    request_times = requests.selectExpr(
        "ticker", "received_at", "to_date(received_at) AS day"
    ).distinct()
    saves = bundles.selectExpr(
        "ticker", "saved_at AS as_of", "struct(saved_at, bundle_id) AS save"
    )
    changes = saves.unionByName(
        bars.selectExpr("ticker", "fetched_at AS as_of").distinct(),
        allowMissingColumns=True,
    )
    changes = changes.withColumn("day", to_date("as_of"))
    prior_days_window = (
        Window.partitionBy("ticker")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_of_day_states = (
        changes.unionByName(request_times.drop("received_at"), allowMissingColumns=True)
        .groupBy("ticker", "day")
        .agg(*(F.max(name).alias(name) for name in ("as_of", "save")))
        .withColumns(
            {name: F.max(name).over(prior_days_window) for name in ("as_of", "save")}
        )
    )
    return (
        request_times.join(changes.unionByName(start_of_day_states), ["ticker", "day"])
        .filter("as_of <= received_at")
        .groupBy("ticker", "received_at")
        .agg(
            F.max("as_of").alias("as_of"), F.max("save")["bundle_id"].alias("bundle_id")
        )
    )


def build_bundle_inventory(bundles: DataFrame, universe: DataFrame) -> DataFrame:
    """Summarize the current bundle of every ticker that is in `universe` or has a saved bundle."""
    save_counts = bundles.groupBy("ticker").agg(count("*").alias("saves"))
    current_bundles = get_current_bundles(with_bundle_status(bundles)).join(
        save_counts, "ticker"
    )
    return current_bundles.join(distinct_tickers(universe), "ticker", "full").select(
        "ticker",
        coalesce("status", lit("no_bundle")).alias("status"),
        coalesce("saves", lit(0)).alias("saves"),
        "bundle_id",
        coalesce("models", array()).alias("models"),
        array_size("pca.explained").alias("components"),
        total("pca.explained").alias("explained_variance"),
    )


def _with_node_lists(bundles: DataFrame) -> DataFrame:
    """Convert tree models with `trees_to_arrow` and move intercepts to their own columns. Tasks unpack one bundle at a time."""
    intercepts = (
        f"{model}.intercept AS {model}_intercept"
        for model in ("boosted_depthwise", "boosted_leafwise")
    )
    rows = bundles.selectExpr("ticker", "scaler", "pca", *MODELS, *intercepts)
    tree_ddl = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in NODE_FIELDS.items()
    )

    def unpack_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        null_trees = pa.nulls(
            1,
            pa.list_(
                pa.struct({field.name: pa.list_(field.type) for field in NODE_TYPE})
            ),
        )
        for batch in batches:
            for row_index in range(batch.num_rows):
                bundle = batch.drop_columns(list(TREE_MODELS)).take([row_index])
                for name in TREE_MODELS:
                    model = batch[name][row_index]
                    bundle = bundle.append_column(
                        name,
                        (
                            trees_to_arrow(load_trees(model))
                            if model.is_valid
                            else null_trees
                        ),
                    )
                yield bundle

    tree_columns_ddl = (f"{name} array<struct<{tree_ddl}>>" for name in TREE_MODELS)
    return rows.mapInArrow(
        unpack_trees,
        ", ".join([rows.drop(*TREE_MODELS).schema.toDDL(), *tree_columns_ddl]),
    )


def flatten_bundles(bundles: DataFrame) -> DataFrame:
    """Flatten bundles into rows that external systems can use for inspection and scoring.

    Each row is one `part` of a `model`, with a zero-based `part_no`. It holds a `value`, a `vector`, or both;
    tree rows instead store their nodes in five parallel arrays. The scaler and PCA are treated as models here.
    """

    def build_parts_sql(
        model: str, part: str, items: str, value: str = "NULL", vector: str = "NULL"
    ) -> str:
        node_fields_sql = ", ".join(
            f"CAST({f'item.{name}' if part == 'tree' else 'NULL'} AS array<{data_type}>) AS {name}"
            for name, data_type in NODE_FIELDS.items()
        )
        row_sql = (
            f"struct('{model}' AS model, '{part}' AS part, no AS part_no, "
            f"CAST({value} AS double) AS value, CAST({vector} AS array<double>) AS vector, {node_fields_sql})"
        )
        return (
            f"if({model} IS NULL, array(), transform({items}, (item, no) -> {row_sql}))"
        )

    part_exprs = [
        build_parts_sql("scaler", "means", "array(scaler.means)", vector="item"),
        build_parts_sql("scaler", "scales", "array(scaler.scales)", vector="item"),
        build_parts_sql(
            "pca",
            "component",
            "pca.components",
            value="pca.explained[no]",
            vector="item",
        ),
        build_parts_sql(
            "boosted_depthwise",
            "intercept",
            "array(boosted_depthwise_intercept)",
            value="item",
        ),
        build_parts_sql("boosted_depthwise", "tree", "boosted_depthwise"),
        build_parts_sql(
            "boosted_leafwise",
            "intercept",
            "array(boosted_leafwise_intercept)",
            value="item",
        ),
        build_parts_sql("boosted_leafwise", "tree", "boosted_leafwise"),
        build_parts_sql(
            "knn", "neighbour", "knn.points", value="knn.targets[no]", vector="item"
        ),
        build_parts_sql("random_forest", "tree", "random_forest"),
        build_parts_sql("svr", "intercept", "array(svr.intercept)", value="item"),
        build_parts_sql("svr", "gamma", "array(svr.gamma)", value="item"),
        build_parts_sql(
            "svr",
            "support_vector",
            "svr.points",
            value="svr.weights[no]",
            vector="item",
        ),
        build_parts_sql("ridge", "intercept", "array(ridge.intercept)", value="item"),
        build_parts_sql("ridge", "weights", "array(ridge.weights)", vector="item"),
    ]
    return _with_node_lists(bundles).selectExpr(
        "ticker", f"inline(concat({', '.join(part_exprs)}))"
    )
