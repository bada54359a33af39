"""Test line deduplication against a brute-force pairwise reference implementation."""

from collections.abc import Sequence
from random import Random

import pytest

from barcast.llm import line_dedup
from barcast.llm.line_dedup import find_duplicate_lines, remove_duplicate_lines
from barcast.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_physical_plan,
    make_prose,
    sample_dir,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def reference_line_dedup(rows: list[tuple], max_edits: int) -> list[tuple]:
    seen_lines, result = [], []
    for doc_id, text in sorted(rows):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            words = split_words(line)
            matches = (
                is_within_edit_distance(line, seen_line, max_edits)
                or (
                    min(len(words), len(seen_words)) >= 10 * max_edits > 0
                    and is_within_edit_distance(words, seen_words, max_edits)
                )
                for seen_line, seen_words in seen_lines
            )
            if not words or not any(matches):
                kept_lines.append(line)
            seen_lines += [(line, words)] if words else []
        result.append(
            (doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines))
        )
    return result


def add_typos(line: str, rng: Random) -> str:
    """Apply up to two random character edits, biased towards the start, middle and end of the line."""
    for _ in range(rng.randint(0, 2)):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    ("edits", "longest"), [(0, 30), (1, 400), (2, 12), (2, 40), (3, 10)]
)
def test_removes_lines_within_edit_distance_of_earlier_line(spark, edits, longest):
    rng = Random(edits)
    originals = [
        "".join(rng.choices("ab é", k=rng.randint(1, rng.choice([5, longest]))))
        for _ in range(60)
    ]
    originals += ["a" * longest, ""]
    texts = [
        "\n".join(add_typos(rng.choice(originals), rng) for _ in range(6))
        for _ in range(70)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    documents = make_df(spark, rows).drop("source").repartition(3)
    assert sorted(
        remove_duplicate_lines(documents, "removed", max_edits=edits).collect()
    ) == reference_line_dedup(rows, edits)


def add_word_edits(words: list[str], max_edits: int, rng: Random) -> str:
    """Apply up to `max_edits` random word edits and join the words into a line, sometimes with irregular whitespace."""
    for _ in range(rng.randint(0, max_edits)):
        pos = rng.choice([0, len(words) // 2, len(words), rng.randint(0, len(words))])
        words = (
            words[:pos]
            + rng.choice([[], ["the"], ["école"], ["😀😀"]])
            + words[pos + rng.randint(0, 1) :]
        )
    return (
        rng.choice(["", "", "\t"])
        + rng.choice([" ", " ", "  ", "\v"]).join(words)
        + rng.choice(["", " "])
    )


@pytest.mark.parametrize(
    ("edits", "lengths"), [(1, [9, 10, 11, 20, 33, 300] * 8), (2, [20, 21, 22])]
)
def test_removes_long_lines_within_word_edit_distance(spark, edits, lengths):
    rng = Random(edits)
    originals = [
        rng.choices(["the", "école", "of", "and"], k=length) for length in lengths
    ] + [["the"] * 21]
    texts = [
        "\n".join(
            add_word_edits(rng.choice(originals), edits + 1, rng) for _ in range(6)
        )
        for _ in originals
    ]
    rows = list(enumerate(texts))
    documents = make_df(spark, rows).drop("source").repartition(3)
    assert sorted(
        remove_duplicate_lines(documents, "removed", max_edits=edits).collect()
    ) == reference_line_dedup(rows, edits)


def test_two_edit_search_generates_variants_only_for_lines_sharing_a_segment(
    spark, monkeypatch
):
    original_variants = line_dedup._variants
    candidate_ids = []

    def variants_spy(spans, max_edits):
        candidate_ids.extend(row.place.doc_id for row in spans.collect())
        return original_variants(spans, max_edits)

    monkeypatch.setattr(line_dedup, "_variants", variants_spy)
    line = make_prose("copied", 12)
    rows = [(n, make_prose(n, 3000, 1000)) for n in range(20)] + [
        (20, line),
        (21, f"#{line[:30]}#{line[30:]}"),
    ]
    duplicates_df = find_duplicate_lines(make_df(spark, rows), max_edits=2)
    assert duplicates_df.select(
        "place.doc_id", "earlier.doc_id", "distance"
    ).collect() == [(21, 20, 2)]
    assert sorted(candidate_ids) == [20, 21]


def test_duplicates_reference_earliest_line_and_respect_min_chars(spark):
    long_line = make_prose(1, 60_000, 60_000)
    rows = [
        (5, f"}}\n{long_line[:70_000]}#{long_line[70_001:]}\nsame line"),
        (2, f"same line\n}}\n{long_line}\nsame line"),
    ]
    duplicates_df = find_duplicate_lines(make_df(spark, rows), min_chars=2)
    positions_df = duplicates_df.select(
        "place.doc_id", "place.line_no", "earlier.doc_id", "earlier.line_no", "distance"
    )
    assert sorted(positions_df.collect()) == [
        (2, 3, 2, 0, 0),
        (5, 1, 2, 2, 1),
        (5, 2, 2, 0, 0),
    ]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "first\nshared"),
        (1, "first\nshared"),
        (None, "shared\nown"),
        (2, "first\n\nshared!"),
        (3, " "),
        (4, None),
    ]
    documents = with_conflicting_columns(make_df(spark, rows))
    deduped_df = remove_duplicate_lines(documents, drop_emptied=True)
    assert deduped_df.dtypes == documents.dtypes and "Python" not in get_physical_plan(
        deduped_df
    )
    actual = sorted((row.doc_id or 0, row.text) for row in deduped_df.collect())
    assert actual == [
        (0, "shared\nown"),
        (1, "first"),
        (1, "first"),
        (3, " "),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    assert sorted(
        deduplicated_lines(spark, sample_dir()).collect()
    ) == reference_line_dedup(rows, 1)


def test_plan_anti_joins_exact_duplicates_once_and_avoids_sorting_documents(
    spark, monkeypatch
):
    original_stage, plans = line_dedup.stage, []

    def stage_spy(df):
        plans.append(get_physical_plan(df))
        return original_stage(df)

    monkeypatch.setattr(line_dedup, "stage", stage_spy)
    deduped_df = remove_duplicate_lines(
        make_df(spark, [(1, "same line"), (2, "same line\nsame lines\nown")])
    )
    assert sum(
        "LeftAnti" in plan for plan in plans
    ) == 1 and "ShuffledHashJoin" in get_physical_plan(deduped_df)
    assert sorted(row.text for row in deduped_df.collect()) == ["own", "same line"]
