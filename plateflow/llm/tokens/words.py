"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from plateflow.llm import arrays
from plateflow.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Per-worker cache limits: entry count (about 130 bytes each) and word length in bytes.
# Longer words rarely repeat.
_REMEMBERED_WORDS = 800_000
_LONGEST_REMEMBERED = 48
# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace characters.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])
# Whether a text ends with an ASCII or Latin-1 letter, indexed by its last two UTF-8 bytes.
_ENDS_LETTER = np.tile(
    [byte < 0x80 and chr(byte).isalpha() for byte in range(256)], (256, 1)
)
_ENDS_LETTER[0xC3, 0x80:0xC0] = [
    chr(code_point).isalpha() for code_point in range(0xC0, 0x100)
]
_PROBE_TEXT = (
    "It's  a probe:\n\n\tcafé 1234 .\r\n  End \u00a0 here. So,\nÉté.c well-off"
)


class WordEncoder:
    """Splits texts into words and calls `encode_word` only on cache misses."""

    def __init__(self, encode_word: Callable[[str], Iterable[int]]):
        self._encode_word = encode_word
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = arrays.flatten_to_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = arrays.binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(words.dictionary.to_numpy(zero_copy_only=False))
        id_bytes, id_offsets = arrays.flatten_to_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            id_bytes.view(np.int32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _look_up(self, words: np.ndarray) -> list[bytes]:
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS * 3 // 4))
        encoded = list(map(self._known.get, words))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            encoded[index] = ids = array(
                "i", self._encode_word(word.decode())
            ).tobytes()
            if len(word) <= _LONGEST_REMEMBERED:
                self._known[word] = ids
        return encoded


class PreTokenizer:
    """Normalizes and pre-tokenizes text, with a fast path for plain words (Latin letters only).

    The fast path uses a translation table built by probing how the tokenizer maps each letter
    inside a word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        letter_map = self._spellings(
            filter(str.isalpha, map(chr, range(0x250))), before="a"
        )
        prefix_map = self._spellings(" \n", before="")
        self._plain = re.compile(
            f"(?:{'|'.join(prefix_map)})?[a{''.join(letter_map)}]+"
        )
        self._table = str.maketrans(letter_map | prefix_map)

    def plain_piece(self, word: str) -> str | None:
        """Return the single pre-token of a plain word, or None for any other word."""
        return word.translate(self._table) if self._plain.fullmatch(word) else None

    def pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self._split(self._normalize(text))]

    def _spellings(self, chars: Iterable[str], before: str) -> dict[str, str]:
        pieces_by_char = {char: self.pieces(f"{before}{char}a") for char in chars}
        return {
            char: pieces[0][len(before) : -1]
            for char, pieces in pieces_by_char.items()
            if len(pieces) == 1
        }


def build_library_encoder(definition: str) -> WordEncoder:
    """Build an encoder backed by `tokenizers`, without special tokens, truncation or padding."""
    tokenizer = _load_plain_tokenizer(definition)
    pre_tokenizer = PreTokenizer(tokenizer)
    tokenize = tokenizer.model.tokenize
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_plain_added_token = any(map(pre_tokenizer.plain_piece, added_tokens))

    def encode_word(word: str) -> list[int]:
        if not has_plain_added_token and (piece := pre_tokenizer.plain_piece(word)):
            return [token.id for token in tokenize(piece)]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordEncoder(encode_word)


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    A path without a scheme is local to the submitting machine. Raises ValueError if word-by-word
    and whole-text encoding differ on a probe text that includes the tokenizer's added tokens.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = files.read_text(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    )
    tokenizer = _load_plain_tokenizer(definition)
    probe = " ".join(
        [_PROBE_TEXT, *map(str, tokenizer.get_added_tokens_decoder().values())]
    )
    expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
    if (
        build_library_encoder(definition).encode(pa.array([probe]))[0].tolist()
        != expected_ids
    ):
        raise ValueError(f"{path} does not encode texts word by word")
    return spark.sparkContext.broadcast(definition)


def _load_plain_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, at the start of ASCII whitespace runs, and at punctuation
    that follows a Latin letter.
    """
    is_space = arrays.is_ascii_space(data)
    space_starts = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts] = ~_IS_UNICODE_SPACE_BYTE[data[space_starts - 2]]
    punct_offsets = (
        np.flatnonzero(data[2:] - np.uint8(ord("!")) <= ord(".") - ord("!")) + 2
    )
    is_boundary[punct_offsets] = _ENDS_LETTER[
        data[punct_offsets - 2], data[punct_offsets - 1]
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
