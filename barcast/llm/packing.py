"""Mixture-controlled sequence packing using deficit round-robin over source queues (Shreedhar and Varghese, 1996).

Each source is a queue of tokens, with its documents in a seeded random order. One round fills one context window: the
queues are visited in turn, and each adds its weighted share of the remaining capacity to its deficit, then consumes as
many whole tokens as the deficit covers. The fractional remainder carries over to the next window.

A queue's cumulative token count after any number of rounds has a closed form. Each task can therefore derive the
deficits carried over from earlier windows and partitions from its documents' queue offsets, with no sequential step.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_arrays,
    rpad,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)

from barcast.llm.tokenizing import load_tokenizer
from barcast.llm.words import (
    TextBuffer,
    to_text_buffer,
    counts_to_offsets,
    to_list_array,
    concat_ranges,
)
from barcast.session import stage

WEIGHT_SCALE = 1 << 30
STRIPES_PER_PARTITION = 4
PIECE_SCHEMA = "source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingSchedule:
    """Round-robin schedule that visits queues in order of exhaustion. Source None pools the remaining sources."""

    window: int
    sources: tuple[str | None, ...]
    tokens: tuple[int, ...]
    weights: tuple[int, ...]

    def queue_of(self, source: Column) -> Column:
        """Map a source column to its queue index."""
        queue_indices = {name: index for index, name in enumerate(self.sources)}
        default_queue = lit(queue_indices.pop(None, 0))
        if not queue_indices:
            return default_queue
        queue_map = map_from_arrays(
            lit(list(queue_indices)), lit(list(queue_indices.values()))
        )
        return coalesce(try_element_at(queue_map, source), default_queue)

    def taken(self, queue: int, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative token counts after `rounds` rounds, for this queue and for all preceding queues."""
        total_consumed = capacity = np.minimum(rounds * self.window, sum(self.tokens))
        remaining_weight = sum(self.weights)
        for tokens, weight in zip(self.tokens[: queue + 1], self.weights):
            # Compute capacity * weight // remaining_weight without overflowing the intermediate product.
            quotient = capacity // remaining_weight
            consumed = np.minimum(
                tokens,
                quotient * weight
                + (capacity - quotient * remaining_weight) * weight // remaining_weight,
            )
            capacity = capacity - consumed
            remaining_weight = remaining_weight - weight
        return consumed, total_consumed - capacity - consumed

    def round_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Binary search for the round that consumes the token at each queue position."""
        rounds = np.zeros_like(positions)
        for bit in reversed(range((sum(self.tokens) // self.window).bit_length())):
            candidates = rounds + (1 << bit)
            rounds = np.where(
                self.taken(queue, candidates)[0] <= positions, candidates, rounds
            )
        return rounds


def plan_schedule(
    doc_sizes: DataFrame, window: int, proportions: Mapping[str, float] | None
) -> PackingSchedule:
    """Build a schedule of at most `window` + 1 weighted queues from rows with `source` and `doc_tokens` columns."""
    source_totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .filter("source IS NOT NULL")
    )
    total_tokens = doc_sizes.agg(F.sum("doc_tokens")).first()[0] or 0
    if proportions is None:
        tokens = dict(
            source_totals.filter(col("tokens") >= total_tokens / window).collect()
        )
        shares = {source: count / total_tokens for source, count in tokens.items()}
    else:
        total_weight = sum(proportions.values())
        if total_weight <= 0 or min(proportions.values()) < 0:
            raise ValueError(
                "Proportions must not be negative, and one must be positive."
            )
        shares = {
            source: weight / total_weight
            for source, weight in proportions.items()
            if weight * window >= total_weight
        }
        tokens = dict(source_totals.filter(col("source").isin(list(shares))).collect())
    if pooled_tokens := total_tokens - sum(tokens.values()):
        tokens[None], shares[None] = pooled_tokens, max(
            1 - sum(shares.values()), 1 / window
        )
    weights = {source: round(shares[source] * WEIGHT_SCALE) for source in tokens}
    order = sorted(
        tokens,
        key=lambda source: (
            Fraction(tokens[source], weights[source]),
            source is None,
            source,
        ),
    )
    return PackingSchedule(
        window,
        tuple(order),
        tuple(map(tokens.get, order)),
        tuple(map(weights.get, order)),
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    proportions: Mapping[str, float] | None = None,
    separator_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill all but the last window with a fixed `source` mixture.

    Returns one row per piece: `doc_id`, `source`, its `start` and `length` within the document's `doc_tokens`, its
    window's `sequence_id`, its `offset` in that window, and its token `ids` as little-endian 32-bit integers.

    `proportions` sets each source's target share of a window. It defaults to the corpus proportions, the only mixture
    that exhausts no source early. No token is dropped or duplicated: when a source is exhausted, its capacity is
    redistributed to the others. Sources that are null, missing from `proportions` or allocated less than one token per
    window share a single queue, which is allocated at least one token per window.

    `separator_id` is appended to every row, so a null or empty text yields one token. Duplicate rows and rows with a
    null id are packed like any other, and the result is independent of the input partitioning.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    tokenize, id_type = load_tokenizer(documents.sparkSession, tokenizer_path)
    tokenized = documents.select(
        "doc_id",
        col("source").cast("string"),
        xxhash64(lit(seed), "doc_id", "source", "text").alias("rank"),
        tokenize("text").alias("ids"),
    )
    tokenized = stage(
        tokenized.selectExpr(
            "*", f"length(ids) div {np.dtype(id_type).itemsize} + 1 AS doc_tokens"
        )
    )
    schedule = plan_schedule(tokenized, window, proportions)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queue in pc.unique(batch["queue"]).to_pylist():
                yield _split_into_pieces(
                    batch.filter(pc.equal(batch["queue"], queue)),
                    queue,
                    schedule,
                    id_type,
                    separator_id,
                )

    queued = _with_token_offsets(
        tokenized.withColumn("queue", schedule.queue_of(col("source")))
    )
    return queued.mapInArrow(
        split_batches, f"doc_id {dict(queued.dtypes)['doc_id']}, {PIECE_SCHEMA}"
    )


def _with_token_offsets(documents: DataFrame) -> DataFrame:
    """Add each document's token offset within its queue.

    The prefix sum is partitioned into stripes (rank ranges) so that no single task processes an entire queue.
    """
    num_stripes = STRIPES_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    documents = documents.withColumn(
        "stripe", shiftright("rank", 64 - num_stripes.bit_length())
    )

    def sum_preceding_tokens(partition_cols: list[str], order_col: str) -> Column:
        window_spec = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("doc_tokens").over(window_spec) - col("doc_tokens")

    stripe_totals = documents.groupBy("queue", "stripe").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    stripe_starts = stripe_totals.select(
        "queue",
        "stripe",
        sum_preceding_tokens(["queue"], "stripe").alias("stripe_start"),
    )
    with_offsets = documents.withColumn(
        "in_stripe", sum_preceding_tokens(["queue", "stripe"], "rank")
    ).join(stripe_starts, ["queue", "stripe"])
    return with_offsets.selectExpr(
        "doc_id",
        "source",
        "ids",
        "doc_tokens",
        "queue",
        "stripe_start + in_stripe AS position",
    )


def _split_into_pieces(
    batch: pa.RecordBatch,
    queue: int,
    schedule: PackingSchedule,
    id_type: str,
    separator_id: int,
) -> pa.RecordBatch:
    """Split the documents of one queue at round boundaries."""
    doc_starts = batch["position"].to_numpy()
    doc_sizes = batch["doc_tokens"].to_numpy()
    first_round, last_round = np.split(
        schedule.round_of(
            queue, np.concatenate([doc_starts, doc_starts + doc_sizes - 1])
        ),
        2,
    )
    rounds = concat_ranges(first_round, last_round - first_round + 1)
    doc_indices = np.repeat(np.arange(len(batch)), last_round - first_round + 1)
    round_starts, preceding_at_start = schedule.taken(queue, rounds)
    round_ends, preceding_at_end = schedule.taken(queue, rounds + 1)
    piece_starts = np.maximum(round_starts, doc_starts[doc_indices])
    lengths = (
        np.minimum(round_ends, (doc_starts + doc_sizes)[doc_indices]) - piece_starts
    )
    ids = np.insert(
        to_text_buffer(batch["ids"]).data.view(id_type).astype("<u4"),
        np.cumsum(doc_sizes - 1),
        separator_id,
    )
    pieces = {
        "doc_id": batch["doc_id"].take(doc_indices),
        "source": batch["source"].take(doc_indices),
        "start": piece_starts - doc_starts[doc_indices],
        "length": lengths,
        "doc_tokens": doc_sizes[doc_indices],
        "sequence_id": rounds,
        "offset": preceding_at_end - preceding_at_start + piece_starts - round_starts,
        "ids": TextBuffer(ids.view(np.uint8), 4 * counts_to_offsets(lengths))
        .to_arrow()
        .cast(pa.binary()),
    }
    return pa.record_batch(pieces).filter(lengths > 0)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Concatenate `pack_documents` pieces into rows of `sequence_id`, `n_tokens` and `input_ids` padded to `window`."""

    @arrow_udf("array<int>")
    def unpack_ids(packed: pa.Array) -> pa.Array:
        return to_list_array(
            to_text_buffer(packed).data.view("<i4"), np.full(len(packed), window)
        )

    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece.ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = rpad("ids", 4 * window, lit(padding_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id", "n_tokens", unpack_ids(padded_ids).alias("input_ids")
    )
