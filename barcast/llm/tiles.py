"""Exact Jaccard similarity edges within candidate clusters of any size, tiled to bound the size of each task."""

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, greatest, lit, size, struct

from barcast.llm.components import find_component_roots
from barcast.partitioning import join_skewed_lookup, repartition_for_compute

BLOCK_SHINGLES = 1 << 19
MAX_BLOCK_SETS = 512
COLUMNS_PER_PRODUCT = 4096

Counts = TypeVar("Counts", Column, np.ndarray)


def is_similar(
    intersection_size: Counts, sum_of_sizes: Counts, threshold: Fraction
) -> Counts:
    """Return whether the Jaccard similarity of two sets is at least `threshold`."""
    return (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= sum_of_sizes * threshold.numerator
    )


def links_in_tiles(
    shingle_sets: DataFrame, threshold: Fraction, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return `doc_id` edges that preserve the connectivity of similar `shingles` across each `cluster`'s `group`s.

    Each cluster is hash-partitioned into blocks, and a tile is a pair of blocks. Two kinds of sets get dedicated
    blocks that are never paired with blocks of the same kind: sets in the largest group, which are already connected,
    and sets flagged `needs_smaller`, which cannot be similar to each other.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, threshold)

    keys = ["cluster", "first_block", "second_block"]
    id_type = dict(shingle_sets.dtypes)["doc_id"]
    tiles = replicate_to_tiles(shingle_sets, block_shingles)
    return (
        repartition_for_compute(tiles, *keys)
        .groupBy(*keys)
        .applyInArrow(find_tile_edges, f"doc_id {id_type}, other_id {id_type}")
    )


def replicate_to_tiles(shingle_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each shingle set to every tile that includes its block."""
    shingle_sets = shingle_sets.withColumn(
        "weight", greatest(size("shingles"), lit(block_shingles // MAX_BLOCK_SETS))
    )
    # Block ids are contiguous per kind, so a kind is paired with the blocks that follow it, modulo the block count.
    kind_expr = """CASE
        WHEN group = largest THEN struct(loose AS first, settled AS blocks, total - settled AS partners)
        WHEN needs_smaller THEN struct(loose + settled AS first, needy AS blocks, total - needy AS partners)
        ELSE struct(0L AS first, loose AS blocks, total AS partners) END AS kind"""
    with_layout = join_skewed_lookup(
        shingle_sets,
        _plan_block_layouts(shingle_sets, block_shingles),
        ["cluster"],
        "inner",
    ).selectExpr("*", kind_expr)
    block_expr = "kind.first + pmod(hash(doc_id, shingles), kind.blocks) AS block"
    with_block = with_layout.filter("kind.partners > 0").selectExpr("*", block_expr)
    with_block = with_block.selectExpr(
        "*", "explode(sequence(0, kind.partners - 1)) AS step"
    )
    return with_block.selectExpr(
        "*", "(kind.first + kind.blocks + step) % total AS partner"
    ).selectExpr(
        "cluster",
        "least(block, partner) AS first_block",
        "greatest(block, partner) AS second_block",
        "block <= partner AS is_first",
        "block >= partner AS is_second",
        "doc_id",
        "shingles",
    )


def _plan_block_layouts(shingle_sets: DataFrame, block_weight: int) -> DataFrame:
    """Compute each cluster's `largest` group and its block count per kind of set: `loose`, `settled` and `needy`."""
    weights = F.sum("weight").alias("weight"), expr(
        "sum(if(needs_smaller, weight, 0)) AS needy"
    )
    groups = (
        shingle_sets.groupBy("cluster", "group")
        .agg(*weights)
        .withColumn("loose", expr("weight - needy"))
    )
    largest = F.max(struct("weight", "group", "loose", "needy"))
    layouts = groups.groupBy("cluster").agg(
        largest["group"].alias("largest"),
        ceil(largest["weight"] / block_weight).alias("settled"),
        *(
            ceil((F.sum(kind) - largest[kind]) / block_weight).alias(kind)
            for kind in ("loose", "needy")
        ),
    )
    return layouts.withColumn("total", expr("loose + settled + needy"))


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each set to the smallest `doc_id` in its connected component within the tile."""
    tile = tile.sort_by("doc_id")
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    first, second = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_first", "is_second")
    )
    intersections = _intersection_sizes(
        shingle_sets.flatten().to_numpy(), sizes, first, second
    )
    rows, columns = is_similar(
        intersections, sizes[first, None] + sizes[second], threshold
    ).nonzero()
    roots = find_component_roots(len(tile), first[rows], second[columns])
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "doc_id": tile["doc_id"].take(non_roots),
            "other_id": tile["doc_id"].take(roots[non_roots]),
        }
    )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of two lists of sets via incidence matrix products over repeated shingles."""
    order = np.argsort(shingles)
    counts = np.diff(
        np.flatnonzero(np.concatenate([[True], np.diff(shingles[order]) != 0, [True]]))
    )
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(counts > 1, counts)
    ]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    intersections = np.zeros((len(first), len(second)), np.int64)
    for start in range(0, len(counts), COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(sizes), min(COLUMNS_PER_PRODUCT, len(counts) - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersections += (incidence[first] @ incidence[second].T).astype(np.int64)
    return intersections
