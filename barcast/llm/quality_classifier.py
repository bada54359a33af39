"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

A line is classified using its own features and the features and labels of the adjacent lines. A document's score is
the expected fraction of its characters that are in good lines.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from barcast.llm.crf import Crf, fit_crf
from barcast.llm.words import (
    TextBuffer,
    Words,
    to_text_buffer,
    counts_to_offsets,
    byte_set,
    to_list_array,
    hash_ngrams,
    concat_ranges,
    mark_group_duplicates,
    split_words,
    to_struct_array,
    text_udf,
)

CHARACTER_CLASSES = [
    byte_set(string.ascii_uppercase.encode()),
    byte_set(string.digits.encode()),
    byte_set(b".,;:'\"()-/"),
    byte_set(b"!?"),
    byte_set(b"|"),
    byte_set(b"#$%&*+<=>@[\\]^_`{}~"),
]
NUM_FEATURES = len(CHARACTER_CLASSES) + 6
DEFAULT_QUALITY_THRESHOLD = 0.3
MAX_Z_SCORE = 8
# Scaling down the neighbours' features regularises their weights more strongly, so a line's own features dominate.
NEIGHBOUR_SCALE = 0.3


class LineFeatures(NamedTuple):
    """Line-level features for a batch of texts. Only `totals` and `has_words` include blank lines."""

    totals: np.ndarray
    has_words: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class QualityModel(NamedTuple):
    """A fitted CRF with the means and scales used to standardise its features."""

    crf: Crf
    means: np.ndarray
    scales: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100,
    penalty: float = 1.0,
    stickiness: float = 1000.0,
) -> QualityModel:
    """Fit the CRF on the documents in `labels` (`doc_id`, `quality` of 0 or 1); lines inherit their document's label.

    Training uses a bounded sample: the `max_documents` labelled ids with the smallest hashes, and up to `max_lines`
    lines from the middle of each. Other label values, null ids and texts with no words are ignored. If the training
    set is empty, the model predicts a probability of 0.5 for every line.
    """

    def sample_line_features(values: pa.Array) -> pa.Array:
        lines = extract_line_features(values)
        line_counts = np.minimum(lines.counts, max_lines)
        line_indices = concat_ranges(
            counts_to_offsets(lines.counts)[:-1] + (lines.counts - line_counts) // 2,
            line_counts,
        )
        return to_list_array(
            lines.features[line_indices].ravel(), line_counts * NUM_FEATURES
        )

    valid_labels = (
        labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct()
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "quality").limit(
        max_documents
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sequences = texts.select(
        "doc_id",
        "quality",
        text_udf(sample_line_features, "array<float>")("text").alias("features"),
    ).distinct()
    training_table = (
        sequences.orderBy(*sequences.columns).limit(max_documents).toArrow()
    )

    features = training_table["features"].combine_chunks()
    line_counts = features.value_lengths().to_numpy().astype(np.int64) // NUM_FEATURES
    features = (
        features.flatten().to_numpy().reshape(-1, NUM_FEATURES).astype(np.float64)
    )
    scaler_input = features if len(features) else np.zeros((1, NUM_FEATURES))
    means = scaler_input.mean(axis=0)
    scales = np.maximum(scaler_input.std(axis=0), 0.05)
    line_labels = np.repeat(
        training_table["quality"].to_numpy().astype(np.int64), line_counts
    )
    crf = fit_crf(
        _add_context_features(features, line_counts, means, scales),
        line_labels,
        line_counts,
        penalty,
        stickiness,
    )
    return QualityModel(crf, means, scales)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, and `line_scores`, the probability that each line is good.

    Blank lines have a null probability and zero weight. A text that is null or has no words scores 0. The score
    depends only on the text.
    """
    return documents.select("doc_id", _quality_column(model).alias("quality")).select(
        "doc_id", "quality.*"
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `threshold`."""
    return documents.filter(_quality_column(model)["score"] >= threshold)


def extract_line_features(values: pa.Array) -> LineFeatures:
    """Split texts after each line feed and compute length, character class and repetition features per line.

    Features for how a line starts and ends are deliberately omitted: they would mark all hard-wrapped prose as bad.
    """
    texts = to_text_buffer(values)
    is_newline = texts.data == ord("\n")
    total_lines = texts.tally(is_newline) + 1
    lines = TextBuffer(
        texts.data,
        np.sort(np.concatenate([texts.offsets, np.flatnonzero(is_newline) + 1])),
    )
    words = split_words(lines)
    has_words = words.counts > 0
    lengths = (lines.lengths() - lines.tally(is_newline))[has_words]
    word_counts = words.counts[has_words]
    features = [
        np.log(lengths),
        np.log(word_counts),
        np.log(lengths / word_counts),
        *(
            np.sqrt(lines.tally(char_class[lines.data])[has_words] / lengths)
            for char_class in CHARACTER_CLASSES
        ),
        *(repeats[has_words] / word_counts for repeats in _count_repeats(words)),
    ]
    line_counts = np.diff(counts_to_offsets(has_words)[counts_to_offsets(total_lines)])
    return LineFeatures(
        total_lines,
        has_words,
        line_counts,
        lengths,
        np.column_stack(features).astype(np.float32),
    )


def _count_repeats(words: Words) -> list[np.ndarray]:
    """Count consecutive duplicate words, repeated words and repeated trigrams within each line."""
    equals_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    trigrams, starts = hash_ngrams(words, 3)
    repeat_line_indices = (
        words.owners[1:][equals_previous],
        words.owners[mark_group_duplicates(words.hashes, words.owners)],
        words.owners[starts][mark_group_duplicates(trigrams, words.owners[starts])],
    )
    return [
        np.bincount(line_indices, minlength=len(words.counts))
        for line_indices in repeat_line_indices
    ]


def _add_context_features(
    features: np.ndarray, line_counts: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardise features and append the adjacent lines' features, first and last line flags, and a bias term."""
    z_scores = np.clip((features - means) / scales, -MAX_Z_SCORE, MAX_Z_SCORE)
    is_first = concat_ranges(np.zeros_like(line_counts), line_counts) == 0
    is_last = np.roll(is_first, -1)
    prev_features = np.roll(z_scores, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(z_scores, -1, axis=0) * ~is_last[:, None]
    return np.column_stack(
        [
            z_scores,
            NEIGHBOUR_SCALE * prev_features,
            NEIGHBOUR_SCALE * next_features,
            is_first,
            is_last,
            np.ones(len(z_scores)),
        ]
    )


def _quality_column(model: QualityModel) -> Column:
    def score_texts(values: pa.Array) -> pa.Array:
        lines = extract_line_features(values)
        features = _add_context_features(
            lines.features, lines.counts, model.means, model.scales
        )
        good_probs = model.crf.marginals(features, lines.counts).positive
        doc_indices = np.repeat(np.arange(len(values)), lines.counts)
        good_chars, total_chars = (
            np.bincount(doc_indices, chars, len(values))
            for chars in (good_probs * lines.lengths, lines.lengths)
        )
        line_probs = np.zeros(len(lines.has_words), np.float32)
        line_probs[lines.has_words] = good_probs
        line_scores = to_list_array(
            pa.array(line_probs, mask=~lines.has_words), lines.totals
        )
        return to_struct_array(
            score=good_chars / np.maximum(total_chars, 1), line_scores=line_scores
        )

    return text_udf(score_texts, "score double, line_scores array<float>")("text")
