"""Detect license texts and notices in documents, reporting the coverage and location of each match.

Each template's word n-grams are reduced to fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003) and stored
in an inverted index. A document's hits on one template that imply a similar start offset form a candidate, which is
verified by a local alignment (Smith and Waterman, 1981) restricted to a band around those hits.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from barcast.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from barcast.llm.words import (
    UTF8_CONTINUATION,
    LOWER_CASE,
    TextBuffer,
    Words,
    to_text_buffer,
    counts_to_offsets,
    byte_set,
    hash_ngrams,
    concat_ranges,
    split_words,
    text_udf,
)

SEPARATORS = ~byte_set(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
NGRAM_SIZE = 3
MATCH, MISMATCH, GAP = 2, -1, -1
MAX_TEMPLATE_CHARS = 32 << 20
MATCH_TYPE = pa.struct(
    {"license": pa.string(), "coverage": pa.float64()}
    | dict.fromkeys(["matched_words", "template_words", "start", "end"], pa.int64())
)
MATCH_SCHEMA = "license string, coverage double, matched_words long, template_words long, start long, end long"


class FingerprintIndex(NamedTuple):
    """Postings sorted by fingerprint, plus each template's words, keywords, posting count and band margin.

    `openings` holds the word count of each template's opening, or of the full template if it has no opening.
    `postings` counts only the postings within those words.
    """

    fingerprints: np.ndarray
    templates: np.ndarray
    positions: np.ndarray
    words: list[np.ndarray]
    key_words: list[np.ndarray]
    postings: np.ndarray
    margins: np.ndarray
    openings: np.ndarray


class Alignment(NamedTuple):
    """An alignment score and the positions of the matching words in the template and in the text."""

    score: int
    in_template: list[int]
    in_text: list[int]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_coverage: float = 0.7,
    window: int = 2,
) -> DataFrame:
    """Return one row per passage matching at least `min_coverage` of the words of a template or its opening, in order.

    The columns are `doc_id`, `license`, `coverage`, `matched_words`, `template_words`, and the passage's `start` and
    exclusive `end` in code points. Case, punctuation and comment markers are ignored. When matches overlap, the best
    is kept, with ties broken by template order. Every `window` + 2 consecutive words of a template contain a
    fingerprint. Null and empty texts have no matches; duplicate rows each produce their own. There is no shuffle: the
    index is sent to every task, so the templates are limited to `MAX_TEMPLATE_CHARS` in total.

    Coverage is always relative to the full template, so it can be below `min_coverage` if only the opening matches.
    """
    # Also index openings separately, as the full template may align best with a similar disclaimer in the next license.
    openings = {
        i: LicenseTemplate(name, opening, keywords)
        for i, (name, _, keywords, opening) in enumerate(templates)
        if opening
    }
    all_templates = [*templates, *openings.values()]
    parent_ids = [*range(len(templates)), *openings]
    index = build_index(all_templates, window)
    licenses = [template.license for template in all_templates]

    def scan_batch(values: pa.Array) -> pa.Array:
        texts = to_text_buffer(values)
        words = _tokenize(texts)
        continuations = np.flatnonzero(UTF8_CONTINUATION[texts.data])
        matches = [[] for _ in range(len(values))]
        for template_id, num_matched, first_word, last_word in _find_matches(
            words, index, min_coverage
        ):
            text_id = words.owners[first_word]
            num_words = len(index.words[parent_ids[template_id]])
            byte_offsets = np.array(
                [
                    texts.offsets[text_id],
                    words.starts[first_word],
                    words.ends[last_word],
                ]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuations, byte_offsets)
            ).tolist()
            matches[text_id].append(
                (
                    licenses[template_id],
                    num_matched / num_words,
                    num_matched,
                    num_words,
                    start - text_start,
                    end - text_start,
                )
            )
        return pa.array(matches, pa.list_(MATCH_TYPE))

    return documents.select(
        "doc_id", inline(text_udf(scan_batch, f"array<struct<{MATCH_SCHEMA}>>")("text"))
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum in each sliding window of `window` hashes."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def build_index(templates: Sequence[LicenseTemplate], window: int) -> FingerprintIndex:
    """Build an inverted index of the templates' winnowed fingerprints."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must total between 1 and {MAX_TEMPLATE_CHARS} characters."
        )
    fingerprints = []
    positions = []
    word_hashes = []
    keyword_hashes = []
    opening_lengths = []
    for template in templates:
        parts = template.text, template.key_words, template.opening or template.text
        words, keywords, opening = (
            _tokenize(to_text_buffer(pa.array([text]))) for text in parts
        )
        if len(words.hashes) < NGRAM_SIZE:
            raise ValueError(
                f"A template needs at least {NGRAM_SIZE} words, unlike {template.text!r}."
            )
        ngram_hashes = hash_ngrams(words, NGRAM_SIZE)[0]
        positions.append(winnow(ngram_hashes, window))
        fingerprints.append(ngram_hashes[positions[-1]])
        word_hashes.append(words.hashes)
        keyword_hashes.append(keywords.hashes)
        opening_lengths.append(len(opening.hashes))
    posting_counts = np.array(list(map(len, positions)))
    margins = np.array([max(2, len(hashes) // 8) for hashes in word_hashes])
    columns = (
        np.concatenate(fingerprints),
        np.repeat(np.arange(len(templates)), posting_counts),
        np.concatenate(positions),
    )
    order = np.argsort(columns[0])
    opening_posting_counts = np.array(
        [
            np.sum(starts + NGRAM_SIZE <= length)
            for starts, length in zip(positions, opening_lengths)
        ]
    )
    return FingerprintIndex(
        *(column[order] for column in columns),
        word_hashes,
        keyword_hashes,
        opening_posting_counts,
        margins,
        np.array(opening_lengths),
    )


def align(
    template: np.ndarray, text: np.ndarray, min_shift: int, max_shift: int
) -> Alignment:
    """Return the best local alignment, limiting template word i to text words i + `min_shift` to i + `max_shift`."""
    shifts = np.arange(min_shift, max_shift + 1)
    text_positions = np.arange(len(template))[:, None] + shifts
    is_match = (
        (text_positions >= 0)
        & (text_positions < len(text))
        & (text.take(text_positions, mode="clip") == template[:, None])
    )
    pair_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(len(shifts))
    scores = np.zeros((len(template) + 1, len(shifts) + 1), np.int64)
    for row, row_pair_scores in enumerate(pair_scores):
        from_prev_row = np.maximum(
            scores[row, :-1] + row_pair_scores, scores[row, 1:] + GAP
        ).clip(0)
        scores[row + 1, :-1] = (
            np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties
        )

    row, column = divmod(int(scores.argmax()), scores.shape[1])
    best = Alignment(int(scores[row, column]), [], [])
    while score := scores[row, column]:
        if score == scores[row - 1, column] + pair_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                best.in_template.append(row)
                best.in_text.append(row + min_shift + column)
        elif score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(best.score, best.in_template[::-1], best.in_text[::-1])


def _tokenize(texts: TextBuffer) -> Words:
    """Split into lowercase alphanumeric tokens. Latin-1 symbols and General Punctuation also act as separators."""
    data = LOWER_CASE[texts.data]
    c2_positions = np.flatnonzero(data[:-1] == 0xC2)
    e2_positions = np.flatnonzero(data[:-2] == 0xE2)
    data[c2_positions[:, None] + np.arange(2)] = data[
        e2_positions[data[e2_positions + 1] == 0x80, None] + np.arange(3)
    ] = ord(" ")
    return split_words(texts._replace(data=data), SEPARATORS)


def _find_candidates(
    words: Words, index: FingerprintIndex, min_coverage: float
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (text id, template id, min shift, max shift) for each cluster with enough hits to be worth aligning."""
    hashes, ngram_starts = hash_ngrams(words, NGRAM_SIZE)
    posting_starts = np.searchsorted(index.fingerprints, hashes)
    is_hit = index.fingerprints.take(posting_starts, mode="clip") == hashes
    counts = (
        np.searchsorted(index.fingerprints, hashes[is_hit], "right")
        - posting_starts[is_hit]
    )
    postings = concat_ranges(posting_starts[is_hit], counts)
    hit_positions = np.repeat(ngram_starts[is_hit], counts)
    hits = np.array(
        [
            hit_positions - index.positions[postings],
            index.templates[postings],
            words.owners[hit_positions],
        ]
    )
    shifts, template_ids, text_ids = hits[:, np.lexsort(hits)]
    is_boundary = (
        (np.diff(text_ids) != 0)
        | (np.diff(template_ids) != 0)
        | (np.diff(shifts) > index.margins[template_ids[1:]])
    )
    cluster_offsets = np.flatnonzero(
        np.concatenate([[True], is_boundary, [len(shifts) > 0]])
    )
    # Each missing or changed word invalidates at most NGRAM_SIZE fingerprints.
    min_hit_ratio = max(1 - NGRAM_SIZE * (1 - min_coverage), 0) / 2
    for start, stop in zip(cluster_offsets[:-1].tolist(), cluster_offsets[1:].tolist()):
        template_id = int(template_ids[start])
        margin = int(index.margins[template_ids[start]])
        if stop - start >= min_hit_ratio * index.postings[template_id]:
            # Repetitive text can produce arbitrarily wide clusters, so align them in overlapping bands.
            step = len(index.words[template_id])
            for min_shift in range(shifts[start], shifts[stop - 1] + 1, step):
                max_shift = min(min_shift + step, int(shifts[stop - 1]))
                yield int(
                    text_ids[start]
                ), template_id, min_shift - margin, max_shift + margin


def _find_matches(
    words: Words, index: FingerprintIndex, min_coverage: float
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (template id, matched word count, first word, last word) for non-overlapping matches, best first."""
    text_offsets = counts_to_offsets(words.counts).tolist()
    matches = []
    for text_id, template_id, min_shift, max_shift in _find_candidates(
        words, index, min_coverage
    ):
        text_start = text_offsets[text_id]
        template_words = index.words[template_id]
        alignment = align(
            template_words,
            words.hashes[text_start : text_offsets[text_id + 1]],
            min_shift - text_start,
            max_shift - text_start,
        )
        num_matched = len(alignment.in_template)
        has_keywords = np.isin(
            index.key_words[template_id], template_words[alignment.in_template]
        ).all()
        covers_opening = (
            np.searchsorted(alignment.in_template, index.openings[template_id])
            >= min_coverage * index.openings[template_id]
        )
        if has_keywords and (
            covers_opening or num_matched >= min_coverage * len(template_words)
        ):
            span = text_start + alignment.in_text[0], text_start + alignment.in_text[-1]
            matches.append(
                (
                    -alignment.score,
                    len(template_words) - num_matched,
                    template_id,
                    num_matched,
                    *span,
                )
            )
    is_covered = np.zeros(len(words.hashes), bool)
    for *_, template_id, num_matched, first_word, last_word in sorted(matches):
        if not is_covered[first_word : last_word + 1].any():
            is_covered[first_word : last_word + 1] = True
            yield template_id, num_matched, first_word, last_word
