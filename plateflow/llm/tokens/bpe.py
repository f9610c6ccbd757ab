"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is a word's encoding if and only if every adjacent pair is compatible: encoding
their concatenation returns the same two tokens. Each prefix therefore has one possible last token.
An Aho-Corasick automaton finds the tokens that are suffixes of the prefix, the compatibility check
selects the one that can follow the preceding token, and the ids are recovered by backtracking.
No merges are applied, and the running time is linear in the word length.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plateflow.llm import arrays
from plateflow.llm.tokens.words import PreTokenizer, WordEncoder, broadcast_tokenizer
from plateflow.llm.workers import prepare_workers

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE}))
}
_WORD_END = "\u2403"


class BytePairCoding:
    """Column functions for byte-level BPE encoding and decoding that match `tokenizers` output.

    No special tokens are added, and no truncation or padding is applied. Rows are processed
    independently, so there is no shuffle, and duplicate rows and other columns are preserved.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        prepare_workers(spark)
        self._definition = broadcast_tokenizer(spark, tokenizer_path)
        _check_supported(json.loads(self._definition.value))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text returns an empty array."""
        return self._apply(_Codec.encode, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null and unknown ids are skipped."""
        return self._apply(_Codec.decode, "string", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return the text's token `ids` and their `decoded` text, to reveal any encoding loss."""
        return self._apply(
            _Codec.round_trip, "struct<ids: array<int>, decoded: string>", text
        )

    def _apply(self, method, return_type: str, column: Column | str) -> Column:
        definition = self._definition

        def byte_pair_coding(values: pa.Array) -> pa.Array:
            result = method(_get_codec(definition.value), values)
            # Release pooled memory so that idle workers don't retain it from their last batches.
            pa.default_memory_pool().release_unused()
            return result

        return F.arrow_udf(byte_pair_coding, return_type)(column)


class PrefixEncoder:
    """Encodes one pre-tokenized word with the `model` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        self._ending = _WORD_END if suffix else ""
        id_to_token = {vocabulary[char]: char for char in _CHAR_TO_BYTE}
        if suffix:
            id_to_token |= {
                vocabulary[char + suffix]: char + _WORD_END for char in _CHAR_TO_BYTE
            }
        self._rank = dict.fromkeys(id_to_token, -1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._pair_rank: dict[tuple[int, int], int] = {}
        for rank, (first, second) in enumerate(_parse_merges(model)):
            left = vocabulary[first]
            right = vocabulary[second]
            token_id = vocabulary[first + second]
            # A merge is unreachable if an earlier merge always consumes part of its inputs.
            if (
                left in id_to_token
                and right in id_to_token
                and self._compatible(left, right)
            ):
                id_to_token[token_id] = id_to_token[left] + id_to_token[right]
                self._rank[token_id] = self._pair_rank[left, right] = rank
                self._halves[token_id] = left, right

        self._automaton = ahocorasick.Automaton()
        for token_id, token in id_to_token.items():
            self._automaton.add_word(token, (token_id, len(token)))
        self._automaton.make_automaton()
        self._fits = lru_cache(maxsize=1 << 17)(self._compatible)

    def encode(self, word: str) -> list[int]:
        word = word + self._ending
        is_compatible = self._fits
        last_token = [None] * len(word)
        backpointers = [0] * len(word)
        for end, (token_id, length) in self._automaton.iter(word):
            if last_token[end] is None and (
                length > end or is_compatible(last_token[end - length], token_id)
            ):
                last_token[end], backpointers[end] = token_id, end - length
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_token[end])
            end = backpointers[end]
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing merges in reverse."""
        rank, limit = self._rank, inf
        while self._pair_rank.get((left, right), inf) >= limit:
            if rank[left] > rank[right]:
                limit, left = rank[left], self._halves[left][1]
            elif rank[right] >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins ties.
                limit = rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class _Codec:
    """Batch encoder and decoder. Uses `tokenizers` only for normalization and pre-tokenization."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._splitter = PreTokenizer(tokenizer)
        self._model = PrefixEncoder(spec["model"])
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._words = WordEncoder(self._encode_word)

        self._joins_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (spec["model"]["vocab"] | self._added).items()
        }
        token_bytes = [
            self._spell(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._words.encode(texts)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = arrays.counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        unknown_indices = np.flatnonzero((ids < 0) | (ids >= len(self._spellings)))
        tokens = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets),
            self._spellings.take(np.delete(ids, unknown_indices)),
        )
        joined = pc.binary_join(tokens, b"" if self._joins_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(word):
            if part in self._added:
                ids.append(self._added[part])
            elif piece := self._splitter.plain_piece(part):
                ids += self._model.encode(piece)
            else:
                for piece in self._splitter.pieces(part):
                    ids += self._model.encode(piece)
        return ids

    def _spell(self, token: str) -> bytes:
        if self._joins_bytes and _CHAR_TO_BYTE.keys() >= set(token):
            return bytes(map(_CHAR_TO_BYTE.get, token))
        return token.encode()


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> _Codec:
    """Build the codec once per worker process, so that its tasks share the word cache."""
    return _Codec(definition)


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or not model["vocab"].keys() >= _CHAR_TO_BYTE.keys():
        raise ValueError("the tokenizer is not a byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"the decoder {spec['decoder']['type']} is not supported")
    for option in "dropout", "continuing_subword_prefix", "ignore_merges":
        if model.get(option):
            raise ValueError(f"the model option {option} is not supported")
    for option in "single_word", "lstrip", "rstrip", "normalized":
        if any(token[option] for token in spec["added_tokens"]):
            raise ValueError(f"the added-token option {option} is not supported")
    merges = list(enumerate(_parse_merges(model)))
    first_merge_rank = {"".join(pair): rank for rank, pair in reversed(merges)}
    if any(
        first_merge_rank.get(part, -1) > rank for rank, pair in merges for part in pair
    ):
        raise ValueError("a merge uses a token that only a later merge makes")
