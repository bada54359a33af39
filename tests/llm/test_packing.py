"""Test that sequence packing preserves every token and matches an iterative deficit round-robin reference."""

import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barcast.llm.packing import PackingSchedule, assemble_sequences, pack_documents
from barcast.llm.queries import TOKENIZER_FILE, packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_prose,
    sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def round_robin(schedule: PackingSchedule) -> list[list[int]]:
    """Simulate deficit round-robin and return the token count of each queue in each window."""
    remaining = list(schedule.tokens)
    deficits = [Fraction(0)] * len(schedule.tokens)
    windows = []
    while capacity := min(schedule.window, sum(remaining)):
        windows.append([])
        for queue, weight in enumerate(schedule.weights):
            deficits[queue] += Fraction(
                capacity * weight, sum(schedule.weights[queue:])
            )
            allocated = min(int(deficits[queue]), remaining[queue])
            deficits[queue], remaining[queue], capacity = (
                deficits[queue] - allocated,
                remaining[queue] - allocated,
                capacity - allocated,
            )
            windows[-1].append(allocated)
    return windows


def assert_contiguous(pieces: list, window_size: int) -> None:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert [
        sequence_lengths[sequence_id]
        for sequence_id in range(len(sequence_lengths) - 1)
    ] == [window_size] * (len(sequence_lengths) - 1)
    assert 0 < sequence_lengths[len(sequence_lengths) - 1] <= window_size


def count_window_mixtures(pieces: list) -> list[Counter]:
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


@given(
    st.integers(1, 40),
    st.lists(
        st.tuples(st.integers(1, 300), st.integers(1, 1 << 27)), min_size=1, max_size=6
    ),
)
@settings(deadline=None, database=None)
def test_closed_form_schedule_matches_iterative_round_robin(window, queues):
    token_counts, weights = zip(*sorted(queues, key=lambda queue: Fraction(*queue)))
    schedule = PackingSchedule(
        window, tuple(map(str, token_counts)), token_counts, weights
    )
    expected = np.array(round_robin(schedule))
    assert (expected[:-1].sum(axis=1) == window).all()
    for queue, count in enumerate(token_counts):
        cumulative_tokens, preceding_tokens = schedule.taken(
            queue, np.arange(len(expected) + 1)
        )
        assert np.diff(cumulative_tokens).tolist() == expected[:, queue].tolist()
        assert (
            np.diff(preceding_tokens).tolist()
            == expected[:, :queue].sum(axis=1).tolist()
        )
        assert (
            schedule.round_of(queue, np.arange(count))
            == np.arange(len(expected)).repeat(expected[:, queue])
        ).all()


def test_schedule_is_exact_for_100_trillion_tokens():
    schedule = PackingSchedule(
        1024, ("a", "b"), (25 * 10**12, 75 * 10**12), (1 << 28, 3 << 28)
    )
    assert np.diff(schedule.taken(0, np.array([9 * 10**10, 9 * 10**10 + 1]))[0]) == 256
    assert schedule.round_of(1, np.array([75 * 10**12 - 1])) == 10**14 // 1024 - 1


def test_query_packs_each_token_once_and_preserves_source_mixture(spark, ids_of):
    pieces = packed_pieces(spark, sample_dir()).collect()
    token_ids = {
        row["doc_id"]: ids_of(row["text"]) for row in read_sample_rows("documents")
    }
    assert_contiguous(pieces, 1024)
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    windows = count_window_mixtures(pieces)
    for source, tokens in sum(windows, Counter()).items():
        assert all(
            abs(window[source] - 1024 * tokens / packed_counts.total()) < 3
            for window in windows[:-1]
        )


def test_proportions_hold_until_source_is_exhausted_regardless_of_partitioning(
    spark, tokenizer_path
):
    documents = make_df(
        spark, [(n, make_prose(n, 30), "abc"[n % 3]) for n in range(90)]
    )
    options = {
        "window": 50,
        "proportions": {"a": 0.605, "b": 0.295, "c": 0.1, "absent": 0},
    }
    pieces = pack_documents(
        documents.repartition(7), tokenizer_path, **options
    ).collect()
    assert sorted(pieces) == sorted(
        pack_documents(documents.coalesce(1), tokenizer_path, **options).collect()
    )
    assert_contiguous(pieces, 50)
    windows = count_window_mixtures(pieces)
    windows_with_a = [window for window in windows if window["a"]][:-1]
    assert {window["a"] for window in windows_with_a} == {30, 31}
    assert (
        abs(sum(window["a"] for window in windows_with_a) - 30.25 * len(windows_with_a))
        <= 1
    )
    windows_without_a = [
        window for window in windows if window["b"] and not window["a"]
    ][:-1]
    assert {window["b"] for window in windows_without_a} == {37, 38}


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, tokenizer_path, ids_of
):
    rows = [(n, text, None if n % 2 else "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", "b"),
        (50, "twice", "b"),
        (50, "twice", "b"),
        (51, make_prose(1, 30_000), "long"),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(make_df(spark, rows)), tokenizer_path, window=64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, padding_id=7).collect()
    }
    assert_contiguous(pieces, 64)
    actual = Counter(
        (piece.doc_id, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(
            sequences[piece.sequence_id].input_ids[piece.offset :][: piece.length]
        )
    )
    assert actual == Counter(
        (row[0], i, token) for row in rows for i, token in enumerate(ids_of(row[1]))
    )
    last_sequence = sequences[len(sequences) - 1]
    assert last_sequence.input_ids[last_sequence.n_tokens :] == [7] * (
        64 - last_sequence.n_tokens
    )


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert pack_documents(make_df(spark, []), tokenizer_path).collect() == []
