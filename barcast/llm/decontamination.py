"""Benchmark items inside documents, by size-partitioned MinHash containment search, in SQL functions only.

Jaccard similarity can't see a 20-word item in a 20,000-word document, so the search asks for containment: the share
of an item's shingles that the document has. As in LSH Ensemble (Zhu et al., 2016) the indexed sets, here the items,
are partitioned by size, and each partition gets its own settings:

- Its items are indexed by bottom-k MinHash sketches, with k just above the number of shingles that its largest item
  may miss. A document that contains an item must then hit the sketch, so the search loses nothing.
- A document probes it only if it is large enough to contain its smallest item, and only with its own smallest hashes,
  up to the largest in the partition's sketches.

Pairs with enough hits are verified on the full sets of shingles, as words rather than hashes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from barcast.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    to_exact_fraction,
    evaluate_once,
)
from barcast.partitioning import join_skewed_lookup
from barcast.session import stage

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
GUARANTEED_HITS = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Each document and item (`item_id`, `text`) of which it contains at least `threshold` of the shingles.

    Returns `doc_id`, `row_key` (a hash of id and text), `item_id`, `shared_shingles`, `item_shingles` and their ratio,
    `containment`. Words are runs of letters and digits, so case, punctuation and layout don't hide a leak. An item
    of fewer than `shingle_words` words must occur whole; null and wordless texts match nothing. Repeated rows of
    either table are reported once, and null ids like any other. An index of more than `broadcast_rows` is shuffled.
    """
    share = to_exact_fraction(threshold)
    named = _with_words(benchmark, "item_id").filter("size(words) > 0").distinct()
    named = stage(named.selectExpr("item_id", "xxhash64(words) AS item", "words"))
    items = named.selectExpr(
        "item", "words", f"least(size(words), {shingle_words}) AS width"
    ).distinct()
    items = items.select(
        "item",
        "width",
        evaluate_once(_shingles(col("width"), _join_words)).alias("phrases"),
        "words",
    )
    needed = f"(size(phrases) * {share.numerator}L + {share.denominator - 1}) div {share.denominator}"
    items = stage(
        items.selectExpr(
            "*", "bigint(size(phrases)) AS item_shingles", f"{needed} AS needed"
        )
    )

    texts = documents.select("doc_id", _row_key().alias("row_key"), "text")
    candidates = stage(
        _find_candidates(texts, stage(_build_sketch_index(items)), broadcast_rows)
    )
    verified = _verify_candidates(texts.join(candidates, "row_key"), items).join(
        named.select("item", "item_id"), "item"
    )
    containment = "shared_shingles / item_shingles AS containment"
    return stage(
        verified.selectExpr(
            "doc_id",
            "row_key",
            "item_id",
            "shared_shingles",
            "item_shingles",
            containment,
        )
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Per row: `doc_id`, whether it is `contaminated`, `n_items`, and the best `containment` with its `item_id`.

    Of equally contained items the smallest id is named. A clean document has containment 0 and no item.
    """
    leaks = find_contamination(documents, benchmark, **settings).groupBy(
        struct("doc_id", "row_key").alias("key")
    )
    leaks = leaks.agg(
        count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
    )
    rows = documents.select(struct("doc_id", _row_key().alias("row_key")).alias("key"))
    report = join_skewed_lookup(rows, leaks, ["key"]).fillna(
        0, ["n_items", "containment"]
    )
    return report.selectExpr(
        "key.doc_id", "n_items > 0 AS contaminated", "n_items", "containment", "item_id"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """The rows in which `find_leaks` finds nothing."""
    leaks = find_contamination(documents, benchmark, **settings)
    same_id = documents["doc_id"].eqNullSafe(leaks["doc_id"])
    return documents.join(
        leaks,
        same_id & (xxhash64(documents["doc_id"], "text") == leaks["row_key"]),
        "left_anti",
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _with_words(texts: DataFrame, *kept: str) -> DataFrame:
    return texts.select(
        *kept,
        evaluate_once(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)).alias(
            "words"
        ),
    )


def _join_words(words: Column) -> Column:
    return array_join(words, " ")


def _shingles(width: Column, form: Callable[[Column], Column]) -> Column:
    """The distinct runs of `width` words, each in the given form."""
    starts = sequence(lit(1), F.size("words") - width + 1)
    runs = transform(starts, lambda start: form(F.slice("words", start, width)))
    return when(F.size("words") >= width, array_distinct(runs)).otherwise(array())


def _build_sketch_index(items: DataFrame) -> DataFrame:
    """The items' sketches, one row per hash, with the hits that a document containing the item is sure to have.

    Shingles that several items have, such as those of a question template, rank last. They would pair every document
    that has them with all those items.
    """
    hashes = items.select(
        "item",
        "width",
        "item_shingles",
        "needed",
        ceil(log2("item_shingles")).alias("size_class"),
        explode(_shingles(col("width"), xxhash64)).alias("hash"),
    ).withColumn("misses", expr("item_shingles - needed"))
    lengths = hashes.groupBy("size_class").agg(
        (F.max("misses") + GUARANTEED_HITS).alias("sketch_length")
    )
    hashes = join_skewed_lookup(
        hashes, hashes.groupBy("hash").count(), ["hash"], "inner"
    )
    ranked = hashes.withColumn(
        "rank", row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    )
    # There is one size class per power of two, so at most 32.
    sketches = ranked.join(broadcast(lengths), "size_class").filter(
        "rank <= sketch_length"
    )
    sure_hits = "least(sketch_length, item_shingles) - misses AS sure_hits"
    return sketches.selectExpr(
        "hash", "item", "size_class", "width", "needed", sure_hits
    )


def _find_candidates(
    texts: DataFrame, index: DataFrame, broadcast_rows: int
) -> DataFrame:
    """For each `row_key` with any, the `items` whose sketches it hits often enough."""
    partitions = index.groupBy("size_class", "width").agg(
        F.min("needed").alias("needed"), F.max("hash").alias("top")
    )
    partitions = partitions.collect()
    widths = sorted({partition.width for partition in partitions}) or [1]
    hashes = concat(*(_shingles(lit(width), xxhash64) for width in widths))
    sets = _with_words(texts, "row_key").select(
        "row_key", evaluate_once(hashes).alias("hashes")
    )
    sets = sets.withColumn("ceiling", _max_probe_hash(F.size("hashes"), partitions))
    probes = sets.select("row_key", "ceiling", explode("hashes").alias("hash")).filter(
        "hash <= ceiling"
    )
    hits = probes.join(
        broadcast_if_small(index.select("hash", "item", "sure_hits"), broadcast_rows),
        "hash",
    )
    enough = (
        hits.groupBy("row_key", "item", "sure_hits")
        .count()
        .filter("count >= sure_hits")
    )
    return enough.groupBy("row_key").agg(collect_list("item").alias("items"))


def _max_probe_hash(size: Column, partitions: Sequence) -> Column:
    """The largest hash that a set of this size needs to probe with, or null if it is too small for every item."""
    nothing = lit(None).cast("long")
    return greatest(
        nothing,
        nothing,
        *(when(size >= part.needed, lit(part.top)) for part in partitions),
    )


def _verify_candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Count exactly the phrases that each text shares with its candidate `items`, without copying it for each."""
    texts = stage(texts.distinct())
    wanted = texts.select("doc_id", "row_key", explode("items").alias("item")).join(
        items.drop("words"), "item"
    )
    widths = _with_words(texts, "doc_id", "row_key").join(
        wanted.select("row_key", "width").distinct(), "row_key"
    )
    key = struct("doc_id", "row_key").alias("key")
    present = widths.select(
        key, explode(_shingles(col("width"), _join_words)).alias("phrase")
    )
    sought = wanted.select(
        key, "item", "item_shingles", "needed", explode("phrases").alias("phrase")
    )
    shared = sought.join(present, ["key", "phrase"], "left_semi").groupBy(
        "key", "item", "item_shingles", "needed"
    )
    shared = shared.agg(count("*").alias("shared_shingles")).filter(
        "shared_shingles >= needed"
    )
    return shared.select("key.*", "item", "shared_shingles", "item_shingles")
