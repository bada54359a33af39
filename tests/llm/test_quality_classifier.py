"""Test CRF marginals against brute-force enumeration and quality scores against held-out labels."""

import textwrap
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm.crf import Crf, fit_crf
from barcast.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from barcast.llm.queries import quality_model, quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_low_quality_text,
    get_physical_plan,
    make_prose,
    sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
TEXTS = [
    (n, make_prose(n, 20 + n) if n % 4 else make_low_quality_text(n, 20 + n))
    for n in range(200)
]
QUALITY_LABELS = [(n, int(n % 4 > 0)) for n in range(200)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    documents = with_conflicting_columns(
        make_df(spark, [*TEXTS, TEXTS[1], (300, None), (301, ""), (None, "no id")])
    )
    labels = [
        *QUALITY_LABELS,
        QUALITY_LABELS[1],
        (300, 1),
        (301, 0),
        (None, 1),
        (5, None),
        (999, 1),
    ]
    return fit_quality_model(documents, make_df(spark, labels, LABELS_SCHEMA))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6])
    crf = Crf(rng.normal(size=4), rng.normal(size=(2, 2)))
    features = rng.normal(size=(10, 4))
    positive_probs = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for scores in np.split(features @ crf.weights, [3, 4]):
        label_sequences = np.array(list(product([0, 1], repeat=len(scores))))
        potentials = np.exp(
            [
                labels @ scores
                + sum(crf.transitions[pair] for pair in pairwise(labels))
                for labels in label_sequences
            ]
        )
        positive_probs += list(potentials @ label_sequences / potentials.sum())
        log_partition += np.log(potentials.sum())
        for labels, prob in zip(label_sequences, potentials / potentials.sum()):
            np.add.at(transition_counts, (labels[:-1], labels[1:]), prob)
    for actual, expected in zip(
        crf.marginals(features, lengths),
        (positive_probs, transition_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_fit_crf_learns_transitions_not_encoded_in_features():
    labels = np.tile([1, 0], 50)
    is_first = np.tile([1.0, 0, 0, 0], 25)
    crf = fit_crf(
        is_first[:, None], labels, np.full(25, 4), penalty=0.01, stickiness=1e9
    )
    assert crf.marginals(is_first[:4, None], np.array([4])).positive == pytest.approx(
        [1, 0, 1, 0], abs=0.02
    )


def test_mixed_document_is_scored_per_line_and_weighted_by_length(spark, model):
    text = f"{make_prose(900, 120)}\n\n{make_low_quality_text(900, 60)}"
    scored_row = score_quality(make_df(spark, [(1, text)]), model).first()
    assert [prob and prob > 0.5 for prob in scored_row.line_scores] == [True] * 6 + [
        None
    ] + [False] * 3
    weights = [len(line) for line in text.split("\n")]
    assert scored_row.score == pytest.approx(
        np.average([prob or 0 for prob in scored_row.line_scores], weights=weights)
    )


def test_hard_wrapped_prose_scores_high(spark, model):
    assert (
        score_quality(
            make_df(spark, [(1, textwrap.fill(make_prose(905, 300), 130))]), model
        )
        .first()
        .score
        > 0.9
    )


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_prose(901, 100_000)),
        (None, make_prose(902)),
        (21, make_low_quality_text(903)),
        *[(22, make_prose(904))] * 2,
    ]
    documents = with_conflicting_columns(make_df(spark, rows))
    scored_df = score_quality(documents, model)
    scores = [row.score for row in scored_df.collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[:3] == [0, 0, 0]
    assert [score > 0.5 for score in scores[len(EDGE_CASE_TEXTS) :]] == [
        True,
        True,
        False,
        True,
        True,
    ]
    assert get_physical_plan(scored_df).count("per_batch") == 1
    filtered_df = drop_low_quality(documents, model)
    assert filtered_df.collect() == [
        row for row, score in zip(documents.collect(), scores) if score >= 0.3
    ]


def test_model_fitted_without_labels_gives_neutral_scores(spark):
    untrained_model = fit_quality_model(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(make_df(spark, [(1, "a\nb")]), untrained_model).first().score
        == 0.5
    )
    assert score_quality(make_df(spark, []), untrained_model).collect() == []


def test_held_out_labels_and_partitioning_do_not_affect_the_model(spark, tmp_path):
    flipped_labels = [
        (n, 1 - quality if is_held_out(n) else quality) for n, quality in QUALITY_LABELS
    ]
    weights = []
    for num_partitions, labels in ((1, QUALITY_LABELS), (5, flipped_labels)):
        make_df(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{num_partitions}/labels.parquet"
        )
        weights.append(
            quality_model(
                make_df(spark, TEXTS).repartition(num_partitions),
                f"{tmp_path}/{num_partitions}",
            ).crf.weights
        )
    assert weights[0].tolist() == weights[1].tolist()


def test_query_predicts_held_out_labels(spark):
    predictions = {
        row.doc_id: row for row in quality_scores(spark, sample_dir("sf0.1")).collect()
    }
    assert len(predictions) == len(read_sample_rows("documents", "sf0.1"))
    assert all(
        row.held_out == is_held_out(n) and row.predicted == (row.score >= 0.3)
        for n, row in predictions.items()
    )
    held_out = [
        row for row in read_sample_rows("labels", "sf0.1") if is_held_out(row["doc_id"])
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.93)):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == quality
                    for row in held_out
                    if row["quality"] == quality
                ]
            )
            > min_recall
        )
