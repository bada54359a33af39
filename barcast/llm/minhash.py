"""Compute shingle sets and their circulant MinHash signatures (Li and Li, 2022), one batch of texts at a time."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from barcast.llm.words import (
    LOWER_CASE,
    HASH_MULTIPLIER,
    to_text_buffer,
    counts_to_offsets,
    mix64,
    hash_ngrams,
    split_words,
)

SHINGLES_PER_BATCH = 1024


def shingle_sets(values: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes, after lowercasing A-Z.

    A shorter text produces a single shingle of all its words. A text with no words produces an empty set.
    """
    texts = to_text_buffer(values)
    words = split_words(texts._replace(data=LOWER_CASE[texts.data]))
    effective_sizes = np.minimum(words.counts, shingle_size)
    sets = [np.empty(0, np.uint64)] * len(values)
    for n in np.unique(effective_sizes[effective_sizes > 0]).tolist():
        hashes = hash_ngrams(words, n)[0]
        offsets = counts_to_offsets(np.maximum(words.counts - n + 1, 0))
        for index in np.flatnonzero(effective_sizes == n):
            sorted_hashes = np.sort(hashes[offsets[index] : offsets[index + 1]])
            sets[index] = sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
    return sets


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of `bands` * `rows` coordinates, using only two permutations of 2 ** `universe_bits` positions.

    The first permutation randomises the shingle positions. Coordinate k is the minimum, over those positions, of the
    second permutation circularly shifted by k. A shingle's values for all coordinates are thus one slice of a table.

    Sets with Jaccard similarity s share no band with probability (1 - s ** rows) ** bands. With the defaults that is
    about one in a million at 0.75, and two in a billion at 0.8.
    """

    bands: int = 50
    rows: int = 5
    universe_bits: int = 20
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation and the circulant permutation."""
        rng = np.random.default_rng(self.seed)
        return tuple(
            rng.permutation(1 << self.universe_bits).astype(np.uint32) for _ in range(2)
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        circulant = self.permutations[1]
        signature_length = self.bands * self.rows
        return sliding_window_view(
            np.resize(circulant, len(circulant) + signature_length - 1),
            signature_length,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of 64-bit shingle hashes."""
        positions = self.permutations[0][shingles >> (64 - self.universe_bits)]
        min_hashes = np.full(self.bands * self.rows, 1 << self.universe_bits, np.uint32)
        for start in range(0, len(positions), SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                self._shifts[positions[start : start + SHINGLES_PER_BATCH]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the LSH bucket key for each set and band by hashing the band's index and coordinates."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for coordinate in np.moveaxis(
            signatures.reshape(len(sets), self.bands, self.rows), 2, 0
        ):
            keys = mix64(keys * HASH_MULTIPLIER + coordinate)
        return keys.view(np.int64)
