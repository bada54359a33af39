"""Tokenization of full texts using a `tokenizers` JSON file that only needs to exist on the driver."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from barcast.llm.words import (
    TextBuffer,
    to_text_buffer,
    counts_to_offsets,
    byte_set,
    text_udf,
)

IS_LETTER = byte_set(string.ascii_letters.encode())
IS_VISIBLE = byte_set(bytes(range(0x21, 0x7F)))
# Possible lead bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# A run of Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer does not split.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]{1,100}$"
# A byte-level vocabulary maps these bytes to themselves and the rest, in order, to U+0100 and up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Encodes text using a `tokenizers` definition, with a fast path that is several times faster for plain byte-level BPE.

    The fast path splits texts where the pre-tokenizer would split regardless of context, and encodes each distinct
    chunk once per batch. Single-word chunks need only the BPE merges, which `tiktoken` applies in bulk.
    """

    def __init__(self, definition: str, id_type: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(id_type)
        config = json.loads(definition)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self.starts_word = ~byte_set(
            WHITESPACE_LEAD_BYTES + bytes(token[0] for token in added_tokens)
        )
        self.ends_word = byte_set(string.punctuation.encode()) & ~byte_set(
            b"".join(added_tokens)
        )
        self.merger = (
            _build_word_encoding(config["model"]["vocab"])
            if _is_plain_byte_level(config)
            else None
        )

    def encode(self, values: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into a single binary value."""
        texts = to_text_buffer(values)
        if self.merger is None:
            return self._encode_any(texts.to_arrow()).cast(pa.binary())
        split_offsets = self._cuts(texts)
        chunks = TextBuffer(texts.data, split_offsets).to_arrow().dictionary_encode()
        is_word = pc.match_substring_regex(
            chunks.dictionary.view(pa.large_string()), PLAIN_WORD
        )
        words = chunks.dictionary.filter(is_word)
        non_words = chunks.dictionary.filter(pc.invert(is_word))
        encoded_chunks = pa.concat_arrays(
            [self._encode_any(non_words), self._encode_words(words)]
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        positions = (
            np.where(is_word, len(non_words) + np.cumsum(is_word), np.cumsum(~is_word))
            - 1
        )
        ids = to_text_buffer(encoded_chunks.take(positions[chunks.indices.to_numpy()]))
        return (
            TextBuffer(
                ids.data, ids.offsets[np.searchsorted(split_offsets, texts.offsets)]
            )
            .to_arrow()
            .cast(pa.binary())
        )

    def _cuts(self, texts: TextBuffer) -> np.ndarray:
        """Find split offsets: before a word's leading space, between a letter and punctuation, after a lone newline."""
        data = texts.data
        starts_word = self.starts_word[texts.data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[1:]
        punctuation = np.flatnonzero(self.ends_word[data[1:]]) + 1
        is_boundary[punctuation[IS_LETTER[data[punctuation - 1]]]] = True
        newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
        is_boundary[
            newlines[IS_VISIBLE[data[newlines - 1]] & starts_word[newlines + 1]] + 1
        ] = True
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_any(self, texts: pa.Array) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array(
            [np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_text_buffer(words)
        ids = self.merger.encode_to_numpy(
            np.insert(data, offsets[1:], ord("\n")).tobytes().decode()
        )
        is_separator = ids == self.merger.encode_single_token("\n")
        sizes = (
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        ) * self.id_type.itemsize
        return TextBuffer(
            ids[~is_separator].astype(self.id_type).view(np.uint8),
            counts_to_offsets(sizes),
        ).to_arrow()


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits only on the standard byte-level regex and applies merges in token id order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if pre_tokenizer.get("type") != "ByteLevel" or model.get("type") != "BPE":
        return False
    unsupported = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        is_word_like = token["content"].isalpha() or token["content"].split() != [
            token["content"]
        ]
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            is_word_like,
        ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return (
        not any(unsupported)
        and len(regular_tokens) == 256 + len(merged_ids)
        and merged_ids == sorted(set(merged_ids))
    )


def _build_word_encoding(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """Build a `tiktoken` encoding for newline-delimited words."""
    unicode_to_byte = {
        0x100 + i: byte
        for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
    }
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1", "replace"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "words", pat_str=r"\n|[^\n]+", mergeable_ranks=ranks, special_tokens={}
    )


class TokenizerUdf(NamedTuple):
    """A UDF that maps text to token ids, packed into a binary value with the NumPy dtype `id_type`."""

    of: Callable[[Column | str], Column]
    id_type: str


def load_tokenizer(spark: SparkSession, path: str) -> TokenizerUdf:
    """Broadcast the tokenizer and return its UDF. No special tokens are added, and a null text yields no ids."""
    definition = Path(path).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> pa.Array:
        # Workers cache broadcast values across tasks, so each worker builds the encoder only once.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], id_type)
        return state["encoder"].encode(texts)

    return TokenizerUdf(text_udf(encode, "binary"), id_type)
