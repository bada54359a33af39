"""Vectorised word splitting and n-gram hashing of text batches as flat NumPy arrays, for use in Arrow UDFs."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
LONG_WORD_BYTES = 64
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean membership lookup table indexed by byte value."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_set(b" \t\n\v\f\r")
UTF8_CONTINUATION = byte_set(bytes(range(0x80, 0xC0)))
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class TextBuffer(NamedTuple):
    """Texts stored in one contiguous UTF-8 buffer; text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def lengths(self) -> np.ndarray:
        """Return the length of each text in code points."""
        return np.diff(self.offsets) - self.tally(UTF8_CONTINUATION[self.data])

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


class Words(NamedTuple):
    """The 64-bit hash, byte span and text index of each word, in order, plus the word count of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def to_text_buffer(values: pa.Array) -> TextBuffer:
    """Convert a string or binary array to a `TextBuffer`, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into slices of about `SLICE_BYTES`, to bound the size of intermediate arrays."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return (
        texts[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already configures a batch size.

    The default allows 64 MB per batch, and both the JVM and the Python worker retain several times their largest batch.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(2 * SLICE_BYTES))


def text_udf(
    function: Callable[[pa.Array], pa.Array], schema: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per text in a slice."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(text_slice) for text_slice in iter_slices(texts)]
        )

    use_small_batches(SparkSession.active())
    return arrow_udf(process_batch, schema)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), pa.array(values)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Hashing of short spans is vectorised, eight bytes at a time."""
    lengths = ends - starts
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = mix64(
        lengths.astype(np.uint64) * HASH_MULTIPLIER
        ^ uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        chunks = (
            uint64_view[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending],
        np.uint64,
    )
    return hashes


def split_words(texts: TextBuffer, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts into words, defined as maximal runs of non-separator bytes."""
    in_word = ~separators[texts.data]
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    counts = np.diff(np.searchsorted(starts, texts.offsets))
    return Words(
        hash_spans(texts.data, starts, ends),
        starts,
        ends,
        np.repeat(np.arange(len(counts)), counts),
        counts,
    )


def hash_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first-word index of every word n-gram. N-grams never cross text boundaries."""
    count = max(len(words.hashes) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for shift in range(n):
        hashes = hashes * HASH_MULTIPLIER + words.hashes[shift : shift + count]
    start_indices = np.flatnonzero(words.owners[:count] == words.owners[n - 1 :])
    return mix64(hashes[start_indices]), start_indices


def mark_group_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag every hash that is duplicated within its group, including the first occurrence."""
    keys = hashes + group_ids.astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_positions]] = is_duplicate[
        order[duplicate_positions + 1]
    ] = True
    return is_duplicate
