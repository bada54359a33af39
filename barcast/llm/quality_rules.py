"""Quality filtering by heuristic rules and a hashed n-gram likelihood ratio (Moore and Lewis, 2010; Xie et al., 2023).

Word unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on trusted documents and
another on the raw corpus, both without sampling. A document's score is its mean log-likelihood ratio per n-gram.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barcast.llm.words import (
    WHITE_SPACE,
    TextBuffer,
    Words,
    to_text_buffer,
    byte_set,
    hash_ngrams,
    mark_group_duplicates,
    iter_slices,
    split_words,
    to_struct_array,
    text_udf,
    use_small_batches,
)

SYMBOLS = byte_set(b"#*$%&|<>")
NGRAM_ORDERS = (1, 2)
REPEAT_NGRAM_SIZE = 3
METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def count_ngrams(documents: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for values in iter_slices(batch["text"]):
                counts += np.bincount(
                    _hashed_ngrams(split_words(to_text_buffer(values)), buckets)[0],
                    minlength=buckets,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    use_small_batches(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 18, smoothing: float = 16.0
) -> np.ndarray:
    """Return each bucket's log probability in the trusted texts minus its log probability in the raw corpus.

    Raw counts are rescaled to the trusted total, then `smoothing` is added to every bucket of both, so an n-gram seen
    in neither has a log ratio of 0. If either table has no words, all log ratios are 0.
    """
    trusted_counts = count_ngrams(trusted, buckets)
    raw_counts = count_ngrams(raw, buckets)
    if not (trusted_counts.any() and raw_counts.any()):
        return np.zeros(buckets)
    return np.log(trusted_counts + smoothing) - np.log(
        raw_counts * (trusted_counts.sum() / raw_counts.sum()) + smoothing
    )


def apply_quality_rules(
    documents: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.15,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics and a `kept` flag from each row's full text. Words are split on ASCII whitespace.

    Returns `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols` (occurrences of `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in repeated trigrams),
    `base_failed` (too few words or too many repeated words), `kept` and `log_ratio`.

    A document is kept if it passes the base rules and its log ratio is at least `threshold`, so identical texts get
    the same result. A null or empty text has 0 for every metric and fails.
    """

    def compute_metrics(values: pa.Array) -> pa.Array:
        texts = to_text_buffer(values)
        words = split_words(texts)
        bucket_ids, doc_indices = _hashed_ngrams(words, len(log_ratios))
        ratio_sums = np.bincount(doc_indices, log_ratios[bucket_ids], len(values))
        ngram_counts = np.bincount(doc_indices, None, len(values))
        return to_struct_array(
            n_words=words.counts,
            word_chars=texts.lengths() - texts.tally(WHITE_SPACE[texts.data]),
            n_symbols=texts.tally(SYMBOLS[texts.data]),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=_count_repeated_words(words),
            log_ratio=ratio_sums / np.maximum(ngram_counts, 1),
        )

    metrics = documents.select(
        "doc_id", text_udf(compute_metrics, METRICS_SCHEMA)("text").alias("all")
    ).select("doc_id", "all.*")
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    passes_filters = ~base_failed & (col("log_ratio") >= threshold)
    return metrics.select(
        *metrics.columns[:-1],
        base_failed.alias("base_failed"),
        passes_filters.alias("kept"),
        "log_ratio"
    )


def _hashed_ngrams(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every n-gram."""
    hashes, starts = (
        np.concatenate(parts)
        for parts in zip(*(hash_ngrams(words, n) for n in NGRAM_ORDERS))
    )
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64), words.owners[
        starts
    ]


def _count_duplicate_lines(texts: TextBuffer) -> np.ndarray:
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_arrow().to_pylist()
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, starts = hash_ngrams(words, REPEAT_NGRAM_SIZE)
    starts = starts[mark_group_duplicates(hashes, words.owners[starts])]
    in_repeated_ngram = np.zeros(len(words.owners), bool)
    in_repeated_ngram[starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return np.bincount(words.owners[in_repeated_ngram], minlength=len(words.counts))
