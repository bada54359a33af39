"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity of word shingles.

An LSH bucket may hold much of the corpus, so its pairs are never enumerated. Edges are found in four steps:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each remaining document is verified against a single candidate, the bucket leader with which it shares the most
   bands. This resolves a group of highly similar documents in linear time, regardless of its size.
3. In buckets that still span several groups, documents that share too few shingles with other groups to gain an edge
   are pruned, such as pages built from one template. The rest are verified against the bucket's most representative
   document, which connects more heavily edited copies to their original.
4. The remaining candidates are compared exactly, in tiles of bounded size that each return at most one edge per
   document. Only documents with the same leader are compared, so a long chain of overlapping texts has linear cost.
"""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    first,
    min_by,
    size,
    struct,
    xxhash64,
)

from barcast.llm.components import connected_components, with_root
from barcast.llm.frames import to_exact_fraction
from barcast.llm.minhash import CirculantMinHash, shingle_sets
from barcast.llm.tiles import BLOCK_SHINGLES, is_similar, links_in_tiles
from barcast.llm.words import to_list_array, to_struct_array, text_udf
from barcast.partitioning import join_skewed_lookup
from barcast.session import stage


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    minhash: CirculantMinHash = CirculantMinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least `threshold`. Texts that are
    null or have no words get no edges. Neither do rows with a null id, which are kept and have a null component. Rows
    that share an id are treated as one document, with the edges of all its texts. `block_shingles` controls how the
    work is split and does not affect the result.
    """
    share = to_exact_fraction(threshold)
    texts = documents.select("doc_id", "text")
    sketches = stage(_compute_sketches(texts, shingle_words, minhash))
    valid = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    originals = valid.groupBy("digest").agg(
        F.min("doc_id").alias("original"), first("bands").alias("bands")
    )
    exact_matches = join_skewed_lookup(
        valid.select("doc_id", "digest"),
        originals.select("digest", "original"),
        ["digest"],
        "inner",
    )

    buckets = originals.selectExpr("original AS doc_id", "explode(bands) AS bucket")
    members = stage(
        _filter_mixed_buckets(buckets, "doc_id", F.min("doc_id").alias("leader"))
    )
    doc_shingles = stage(
        _compute_shingle_sets(
            texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"),
            shingle_words,
        )
    )
    edges = _find_bucket_edges(members, doc_shingles, share, block_shingles).union(
        exact_matches.select("doc_id", "original")
    )

    components = with_root(
        sketches.select("doc_id", "n_shingles"),
        connected_components(edges),
        "doc_id",
        "component_id",
    )
    return components.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep the smallest id in each group from `near_duplicate_groups`, then deduplicate rows by id and text."""
    duplicate_ids = (
        near_duplicate_groups(documents, **kwargs).filter("NOT kept").select("doc_id")
    )
    retained_docs = documents.join(stage(duplicate_ids), "doc_id", "left_anti").select(
        documents["*"]
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
    )
    return (
        retained_docs.select(struct("*").alias("row"), row_number.alias("nth"))
        .filter("nth = 1")
        .select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    minhash = replace(
        minhash
    )  # Copy to avoid serializing cached tables; each task rebuilds them from the seed.

    def compute_sketch(values: pa.Array) -> pa.Array:
        doc_shingles = shingle_sets(values, shingle_words)
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in doc_shingles], np.int64),
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
                pa.binary(),
            ),
            bands=to_list_array(
                minhash.band_keys(doc_shingles).ravel(),
                np.full(len(doc_shingles), minhash.bands),
            ),
        )

    sketch_col = text_udf(
        compute_sketch, "n_shingles long, digest binary, bands array<long>"
    )("text")
    return texts.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def hash_shingles(values: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets(values, shingle_words)],
            pa.list_(pa.int64()),
        )

    version = xxhash64("text").alias("version")
    return texts.distinct().select(
        "doc_id",
        version,
        text_udf(hash_shingles, "array<long>")("text").alias("shingles"),
    )


def _filter_mixed_buckets(
    members: DataFrame, label: str, *aggregates: Column
) -> DataFrame:
    """Keep members of buckets with more than one distinct `label`, and attach the per-bucket `aggregates`."""
    buckets = members.groupBy("bucket").agg(
        (F.min(label) < F.max(label)).alias("mixed"), *aggregates
    )
    return join_skewed_lookup(
        members, buckets.filter("mixed").drop("mixed"), ["bucket"], "inner"
    )


def _find_bucket_edges(
    members: DataFrame, doc_shingles: DataFrame, share: Fraction, block_shingles: int
) -> DataFrame:
    """Return edges that give the same connected components as all similar pairs within each bucket."""
    groups = connected_components(_find_leader_edges(members, doc_shingles, share))
    candidates = stage(
        _filter_candidate_members(
            with_root(members.drop("leader"), groups, "doc_id", "group"),
            doc_shingles,
            share,
        )
    )
    groups = connected_components(
        groups.union(
            _find_leader_edges(candidates.filter("is_outsider"), doc_shingles, share)
        )
    )
    unresolved = _filter_mixed_buckets(
        with_root(candidates, groups, "doc_id", "group"), "group"
    )
    clusters = stage(
        unresolved.selectExpr(
            "leader AS cluster", "doc_id", "group", "needs_smaller"
        ).distinct()
    )
    return groups.union(
        stage(
            links_in_tiles(
                stage(doc_shingles.join(clusters, "doc_id")), share, block_shingles
            )
        )
    )


def _find_leader_edges(
    members: DataFrame, doc_shingles: DataFrame, share: Fraction
) -> DataFrame:
    band_counts = members.filter("doc_id != leader").groupBy("doc_id", "leader").count()
    best_leaders = band_counts.groupBy("doc_id").agg(
        min_by("leader", struct(-col("count"), "leader")).alias("leader")
    )
    pairs = best_leaders.join(doc_shingles, "doc_id").join(
        doc_shingles.selectExpr("doc_id AS leader", "shingles AS others"), "leader"
    )
    intersection_size = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return pairs.filter(is_similar(intersection_size, total_size, share)).select(
        "doc_id", "leader"
    )


def _filter_candidate_members(
    members: DataFrame, doc_shingles: DataFrame, share: Fraction
) -> DataFrame:
    """Keep members that could still connect two groups, and choose a new leader for each bucket.

    The leader is the member with the fewest shingles exclusive to its group. `is_outsider` flags members outside their
    leader's group, and `needs_smaller` flags those that can only match smaller shingle sets.
    """
    members = stage(_filter_mixed_buckets(members, "group"))
    candidates = stage(
        _find_cross_group_candidates(
            doc_shingles.join(members.select("doc_id", "group").distinct(), "doc_id"),
            share,
        )
    )
    representative = F.min(struct("own", "doc_id", "group")).alias("typical")
    min_size = F.min("size").alias("smallest")
    members = _filter_mixed_buckets(
        members.join(candidates, "doc_id"), "group", representative, min_size
    )
    return members.filter("reach >= smallest").selectExpr(
        "bucket",
        "doc_id",
        "typical.doc_id AS leader",
        "group != typical.group AS is_outsider",
        "reach < size AS needs_smaller",
    )


def _find_cross_group_candidates(doc_shingles: DataFrame, share: Fraction) -> DataFrame:
    """Return ids with at least `share` of their shingles in other groups, a prerequisite for any cross-group edge.

    `size` is the shingle count, `own` is the number of shingles found in no other group, and `reach` is the size of
    the largest set that could meet the threshold, assuming it contains all of the document's shared shingles.
    """
    shingles = doc_shingles.selectExpr(
        "doc_id",
        "version",
        "group",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    shared_counts = (
        join_skewed_lookup(shingles, shared_shingles, ["shingle"], "inner")
        .groupBy("doc_id", "version", "size")
        .count()
    )
    candidates = shared_counts.filter(
        f"count * {share.denominator} >= size * {share.numerator}L"
    )
    max_match_size = expr(
        f"max(count * {share.numerator + share.denominator} div {share.numerator} - size) AS reach"
    )
    return candidates.groupBy("doc_id").agg(
        F.min("size").alias("size"), expr("min(size - count) AS own"), max_match_size
    )
