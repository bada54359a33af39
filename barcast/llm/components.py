"""Connected components using large-star/small-star (Kiveris et al., 2014), sped up by per-partition contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from barcast.partitioning import join_skewed_lookup
from barcast.session import stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given an edge list of two id columns, map each `node` to the smallest id in its component, its `root`.

    Roots themselves are omitted. The number of steps is logarithmic in the component size, and no step adds edges.
    """
    src, dst = (col(name) for name in pairs.columns)
    edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = stage(edges)
    while True:
        for step in (
            partial(_contract_edges, edges_per_task=edges_per_task),
            _run_star_iteration,
        ):
            edges = stage(step(edges))
            if _is_star_forest(edges):
                return edges


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def with_root(
    df: DataFrame, components: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the component root of each row's `key` as `output_col`, defaulting to the key if not in `components`."""
    roots = components.select(col("node").alias(key), col("root").alias(output_col))
    return df.join(roots, key, "left").withColumn(output_col, coalesce(output_col, key))


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract each chunk of about `edges_per_task` edges into stars with the same connectivity, without a shuffle."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    return edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
        contract_partition, edges.schema
    )


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids = pa.concat_arrays(edges.columns).unique().sort()
    roots = find_component_roots(
        len(ids), *(pc.index_in(column, ids).to_numpy() for column in edges.columns)
    )
    return pa.record_batch({"node": ids, "root": ids.take(roots)}).filter(
        roots != np.arange(len(ids))
    )


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    return _small_star(_large_star(edges)).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    smallest = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    return join_skewed_lookup(edges, smallest, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_skewed_lookup(edges, _smallest_neighbours(edges), ["node"], "inner")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_smaller)"
    )
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), bool_or("has_smaller").alias("has_smaller")
    )
    return degrees.filter("has_smaller AND degree > 1").isEmpty()
