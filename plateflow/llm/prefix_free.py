"""Prefix-free parsing, and suffix sorting based on the resulting dictionary and parse.

A trigger is a byte window whose minimum rolling hash is at its first or last position. A phrase
spans from one trigger through the next. Because every phrase ends with a trigger and has none in
its interior, no phrase suffix is a prefix of another. Text suffixes therefore sort by their phrase
suffix, with ties broken by the rest of the parse (Boucher et al. 2019).

This definition guarantees that every string of `depth` bytes contains a trigger. Suffixes with a
common prefix of that length thus have phrases that end with the same trigger, so the suffix array
can be partitioned into one bucket per trigger and each bucket sorted independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plateflow.llm import arrays

_ROLLING_WINDOW_BYTES = 8


class Phrases(NamedTuple):
    """Phrases in a batch. Each covers the suffixes from `start` up to its closing `trigger`."""

    row: np.ndarray
    start: np.ndarray
    trigger: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser for sorting suffixes by their first `depth` bytes."""

    depth: int

    def __post_init__(self) -> None:
        if self.depth < _ROLLING_WINDOW_BYTES + 2:
            raise ValueError(
                f"repeats must be at least {_ROLLING_WINDOW_BYTES + 2} bytes long"
            )

    @property
    def trigger_bytes(self) -> int:
        return (self.depth + _ROLLING_WINDOW_BYTES) // 2

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse each text into phrases, dropping those with no suffix of at least `depth` bytes."""
        triggers = self._triggers(data)
        row_ids = arrays.offsets_to_segment_ids(np.searchsorted(triggers, offsets))
        starts = np.maximum(np.concatenate([[0], triggers + 1])[:-1], offsets[row_ids])
        has_full_suffix = starts + self.depth <= offsets[row_ids + 1]
        return Phrases(
            row_ids[has_full_suffix], starts[has_full_suffix], triggers[has_full_suffix]
        )

    def buckets(self, data: np.ndarray, triggers: np.ndarray) -> np.ndarray:
        """Hash each trigger to a bucket key. Collisions merge buckets but do not affect results."""
        blocks = arrays.uint64_windows(data)
        hashes = np.zeros(len(triggers), np.uint64)
        for offset in (*range(0, self.trigger_bytes - 8, 8), self.trigger_bytes - 8):
            hashes = (hashes ^ (hashes >> 29)) * arrays.GOLDEN_RATIO_64 + blocks[
                triggers + offset
            ]
        return arrays.mix64(hashes).view(np.int64)

    def repeated_bytes(
        self, data: np.ndarray, offsets: np.ndarray, prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's byte range covered by suffixes also found in an earlier context.

        A context consists of a phrase's `prefix_lengths` bytes before its closing trigger, followed
        by up to `depth` bytes starting at that trigger. Contexts must be in corpus order and form
        complete buckets. The range is relative to the context, and empty if none of its suffixes
        is a duplicate.
        """
        triggers = offsets[:-1] + prefix_lengths
        suffix_lengths = offsets[1:] - triggers
        parse_order, lcp = self._parse_order(data, triggers, suffix_lengths)

        def get_parse_ranks(depth: int) -> np.ndarray:
            ranks = np.empty(len(prefix_lengths), np.int64)
            ranks[parse_order] = np.cumsum(lcp < depth)
            return ranks

        starts, ends = np.zeros((2, len(prefix_lengths)), np.int64)
        active_ids = np.arange(len(prefix_lengths))
        dictionary_rank = get_parse_ranks(self.trigger_bytes)
        for lookback in range(prefix_lengths.max() + 1):
            if lookback:
                # Extend phrase suffixes left by one byte; sort by that byte, then by previous rank.
                can_extend = prefix_lengths[active_ids] >= lookback
                active_ids = active_ids[can_extend]
                first_byte = data[triggers[active_ids] - lookback].astype(np.int64)
                keys = first_byte << 32 | dictionary_rank[can_extend]
                dictionary_rank = np.unique(keys, return_inverse=True)[1]
            corpus_rank = (
                dictionary_rank << 32
                | get_parse_ranks(self.depth - lookback)[active_ids]
            )
            suffix_array = np.argsort(corpus_rank, kind="stable")
            duplicates = active_ids[
                suffix_array[~arrays.is_run_start(corpus_rank[suffix_array])]
            ]
            starts[duplicates] = prefix_lengths[duplicates] - lookback
            ends[duplicates] = np.maximum(
                ends[duplicates], starts[duplicates] + self.depth
            )
        return starts, ends

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        num_windows = len(data) - self.trigger_bytes + 1
        if num_windows <= 0:
            return np.zeros(0, np.int64)
        hashes = (arrays.uint64_windows(data) * arrays.GOLDEN_RATIO_64 >> 32).astype(
            np.uint32
        )
        span = self.trigger_bytes - _ROLLING_WINDOW_BYTES
        rolling_min, width = hashes, 1
        while width < span:
            step = min(width, span - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        min_is_first = hashes[:num_windows] <= rolling_min[1 : num_windows + 1]
        min_is_last = hashes[span : span + num_windows] < rolling_min[:num_windows]
        return np.flatnonzero(min_is_first | min_is_last)

    def _parse_order(
        self, data: np.ndarray, triggers: np.ndarray, suffix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order and longest common prefix (LCP) array of the suffixes at `triggers`.

        Phrases are prefix-free, so phrase sequences sort in the same order as their raw bytes.
        """
        padded = np.concatenate([data, np.zeros(self.depth + 4, np.uint8)])
        sort_keys = sliding_window_view(padded, self.depth + 4)[triggers]
        sort_keys *= np.arange(self.depth + 4) < suffix_lengths[:, None]
        # Use the length as a tiebreaker to distinguish end-of-text padding from real zero bytes.
        sort_keys[:, self.depth :] = (
            suffix_lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
        )
        order = np.argsort(sort_keys.view(f"S{self.depth + 4}").ravel())
        sort_keys = sort_keys[order]
        suffix_lengths = suffix_lengths[order]
        mismatches = sort_keys[1:] != sort_keys[:-1]
        mismatches[:, self.depth] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(suffix_lengths[1:], suffix_lengths[:-1]),
        )
        return order, np.concatenate([[0], lcp])
