"""Test near-duplicate grouping against a brute-force pairwise reference implementation."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm import near_dedup
from barcast.llm.components import connected_components
from barcast.llm.minhash import CirculantMinHash
from barcast.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from barcast.llm.tiles import replicate_to_tiles, links_in_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_prose,
    split_words,
    with_conflicting_columns,
    words,
)

ARROW_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
PAIRS_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})
SHINGLE_SETS_SCHEMA = (
    "cluster long, group long, doc_id long, needs_smaller boolean, shingles array<long>"
)


def make_shingles(text: str | None) -> set:
    tokens = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(shingle_sets: list[tuple[int, set]]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if left and 4 * len(left & right) >= 3 * len(left | right)
    ]


def replace_random_words(original: list[str], num_edits: int, rng: Random) -> str:
    positions = rng.sample(range(len(original)), num_edits)
    return " ".join(
        f"x{rng.randrange(3)}" if i in positions else word
        for i, word in enumerate(original)
    )


def get_compared_pairs(shingles_df, block_shingles: int) -> set[tuple[int, int]]:
    sides_by_tile = defaultdict(lambda: ([], []))
    for row in (
        replicate_to_tiles(shingles_df, block_shingles).drop("shingles").collect()
    ):
        for side, is_member in zip(
            sides_by_tile[row[:3]], (row.is_first, row.is_second)
        ):
            side += [row.doc_id] * is_member
    return {
        (min(pair), max(pair))
        for sides in sides_by_tile.values()
        for pair in product(*sides)
        if pair[0] != pair[1]
    }


def test_signature_is_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(bands=6, rows=3, universe_bits=6)
    initial_perm, circulant_perm = minhash.permutations
    members = np.array([0, 5, 17, 63], np.uint64)
    expected = [
        np.roll(circulant_perm, -shift)[initial_perm[members]].min()
        for shift in range(18)
    ]
    assert minhash.signature(members << 58).tolist() == expected


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(1)
    hash_sets = [rng.integers(0, 1 << 64, 2400, np.uint64) for _ in range(40)]
    agreement = np.mean(
        [
            minhash.signature(hashes[:2100]) == minhash.signature(hashes[300:])
            for hashes in hash_sets
        ]
    )
    assert agreement == pytest.approx(0.75, abs=0.015)


@pytest.mark.parametrize("edges_per_task", [1, 1000])
def test_connected_components_handles_shuffled_path_star_and_self_loop(
    spark, edges_per_task
):
    path = Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = {
        node: root
        for node, root in roots(
            {endpoint for edge in edges for endpoint in edge}, edges
        ).items()
        if node != root
    }
    spark.conf.set(ARROW_BATCH_ROWS_CONF, edges_per_task)
    try:
        actual = connected_components(
            make_df(spark, edges, PAIRS_SCHEMA), edges_per_task
        ).collect()
    finally:
        spark.conf.unset(ARROW_BATCH_ROWS_CONF)
    assert sorted(actual) == sorted(expected.items())


def test_tiles_connect_all_similar_groups_regardless_of_block_size(spark):
    rng = Random(2)
    shingle_sets = [(n, set(rng.sample(range(14), 9))) for n in range(40)] + [
        (40 + n, set(range(n, 9000))) for n in range(2)
    ]
    known_edges = [(n, 0) for n in range(10)]
    rows = [
        (0, 0 if n < 10 else n, n, False, sorted(shingles))
        for n, shingles in shingle_sets
    ]
    shingles_df = spark.createDataFrame(rows, SHINGLE_SETS_SCHEMA)
    expected = roots(range(42), known_edges + find_similar_pairs(shingle_sets))
    assert (
        roots(
            range(42),
            known_edges + links_in_tiles(shingles_df, Fraction(3, 4)).collect(),
        )
        == expected
    )
    small_block_edges = links_in_tiles(
        shingles_df.filter("doc_id < 40"), Fraction(3, 4), block_shingles=30
    ).collect()
    assert roots(range(42), [*known_edges, *small_block_edges, (40, 41)]) == expected


def test_tiles_prune_exactly_the_pairs_that_cannot_add_an_edge(spark):
    rows = [(0, 0 if n < 10 else n, n, n % 2 == 1, [n]) for n in range(40)]
    expected = {
        (a, b)
        for a, b in combinations(range(40), 2)
        if b >= 10 and not (a >= 10 and a % 2 and b % 2)
    }
    assert (
        get_compared_pairs(
            spark.createDataFrame(rows, SHINGLE_SETS_SCHEMA), block_shingles=4
        )
        == expected
    )


def test_templates_chains_and_edited_copies_need_few_comparisons(spark, monkeypatch):
    docs_per_case, rng = 300, Random(5)
    template, original, book = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("tob", (84, 84, 6100))
    )
    texts = [
        *(
            template + [f"u{page}-{n}" for n in range(20)]
            for page in range(docs_per_case)
        ),
        *(book[20 * page :][:104] for page in range(docs_per_case)),
        *(
            [
                f"e{copy_id}" if i in positions else word
                for i, word in enumerate(original)
            ]
            for copy_id, positions in enumerate(
                rng.sample(range(84), 2) for _ in range(docs_per_case - 1)
            )
        ),
        original,
    ]
    compared_pairs = set()

    def links_in_tiles_spy(shingles_df, threshold, block_shingles):
        compared_pairs.update(get_compared_pairs(shingles_df, block_shingles))
        return links_in_tiles(shingles_df, threshold, block_shingles)

    monkeypatch.setattr(near_dedup, "links_in_tiles", links_in_tiles_spy)
    actual = near_duplicate_groups(
        make_df(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        n: min(n, 2 * docs_per_case) for n in range(len(texts))
    }
    assert len(compared_pairs) < 5 * len(texts)


def test_groups_match_brute_force_reference(spark):
    rng = Random(3)
    original = words("cloud", 60)
    chain = words("chain", 150)
    numbered_words = [f"w{n}" for n in range(104)]
    boilerplate = " ".join(words("notice", 40))
    long_text = make_prose(4, 100_000)
    texts = [
        *(replace_random_words(original, rng.randint(0, 3), rng) for _ in range(250)),
        *(" ".join(chain[start : start + 60]) for start in range(0, 90, 6)),
        *(f"{boilerplate} {' '.join(words(n, rng.randint(2, 20)))}" for n in range(60)),
        *(
            " ".join(part)
            for part in (numbered_words, numbered_words[:79], numbered_words[26:])
        ),
        *(EDGE_CASE_TEXTS * 2),
        *["TWO  WORDS", "É", "é", long_text, f"{long_text} more"],
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (1000, make_prose(5)),
        (1000, make_prose(6)),
        (1001, make_prose(5)),
        (1002, make_prose(6)),
    ]
    shingle_sets = [(doc_id, make_shingles(text)) for doc_id, text in rows]
    component_ids = roots(dict(shingle_sets), find_similar_pairs(shingle_sets))
    expected = [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]

    documents = with_conflicting_columns(
        make_df(spark, [*rows, (None, make_prose(5))])
    ).repartition(3)
    actual = near_duplicate_groups(documents, block_shingles=2048).collect()
    assert sorted(row for row in actual if row.doc_id is not None) == sorted(expected)
    assert [row for row in actual if row.doc_id is None] == [(None, 76, None, True)]


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_preserves_schema(spark):
    rows = [
        (2, make_prose(1)),
        (1, f"{make_prose(1)} more"),
        (3, make_prose(2)),
        (3, make_prose(2)),
        (4, None),
        (5, None),
        (None, make_prose(1)),
    ]
    documents = with_conflicting_columns(make_df(spark, rows))
    documents = documents.select(*(f"`{name}`" for name in reversed(documents.columns)))
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 1, 3, 4, 5]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []
