"""Test that count-based rules match a Python reference and that the likelihood ratio detects low-quality text."""

from collections import Counter

import numpy as np
import pytest

from barcast.llm.quality_rules import apply_quality_rules, count_ngrams, fit_log_ratios
from barcast.llm.queries import quality_rule_results
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_low_quality_text,
    get_physical_plan,
    make_prose,
    sample_dir,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_reference_for_edge_case_and_borderline_rows(spark):
    repeated_text = " ".join(f"w{n}" for n in range(25))
    unique_text = " ".join(f"x{n}" for n in range(50))
    borderline = [
        unique_text,
        unique_text[3:],
        f"{repeated_text} {unique_text} {repeated_text}",
        f"{repeated_text} {unique_text[3:]} {repeated_text}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *borderline,
        "a a a a",
        "a\n\na\n \n \na\r\na",
        "#*$%&|<>@",
        make_low_quality_text(2),
        make_prose(1, 200_000),
    ]
    rows = [*enumerate(texts), (None, unique_text), (0, unique_text), (0, unique_text)]
    results_df = apply_quality_rules(
        with_conflicting_columns(make_df(spark, rows)), np.zeros(8)
    )
    expected = [
        (doc_id, *compute_base_metrics(text), not compute_base_metrics(text)[-1], 0)
        for doc_id, text in rows
    ]
    assert results_df.collect() == expected
    assert get_physical_plan(results_df).count("per_batch") == 1


def test_log_ratio_averages_smoothed_unigram_and_bigram_log_ratios(spark):
    def count_unigrams_and_bigrams(*texts: str) -> Counter:
        return Counter(
            ngram
            for words in map(str.split, texts)
            for ngram in [*words, *zip(words, words[1:])]
        )

    texts = ["a b a c", "a b", "d d d a", "e"]
    documents = make_df(spark, list(enumerate(texts))).repartition(3)
    log_ratios = fit_log_ratios(
        documents.filter("doc_id < 2"), documents, smoothing=0.5
    )
    target_counts = count_unigrams_and_bigrams(*texts[:2])
    raw_counts = count_unigrams_and_bigrams(*texts)
    results = sorted(
        apply_quality_rules(documents, log_ratios, threshold=0, min_words=1).collect()
    )
    for text, row in zip(texts, results):
        likelihood_ratios = [
            (target_counts[ngram] + 0.5)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 0.5)
            for ngram in count_unigrams_and_bigrams(text).elements()
        ]
        assert row.log_ratio == pytest.approx(np.log(likelihood_ratios).mean())
    assert [row.kept for row in results] == [True, True, False, False]


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty_df = make_df(spark, [])
    assert not count_ngrams(empty_df, 8).any()
    log_ratios = fit_log_ratios(empty_df, make_df(spark, [(1, "a b")]), buckets=8)
    assert not log_ratios.any()
    assert apply_quality_rules(empty_df, log_ratios).collect() == []


def test_query_keeps_unlabelled_prose_and_rejects_low_quality_text_missed_by_base_rules(
    spark,
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.1")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.1")
    }
    results = quality_rule_results(spark, sample_dir("sf0.1")).collect()
    assert {row.doc_id: row[1:7] for row in results} == {
        doc_id: compute_base_metrics(text) for doc_id, text in texts.items()
    }
    passed_base_rules = [row for row in results if not row.base_failed]
    unlabelled_prose = [
        row
        for row in passed_base_rules
        if row.doc_id not in labels
        and not row.n_symbols
        and "!" not in texts[row.doc_id]
    ]
    assert np.mean([row.kept for row in unlabelled_prose]) > 0.995
    assert (
        np.mean([row.kept for row in passed_base_rules if labels.get(row.doc_id) == 0])
        < 0.02
    )
