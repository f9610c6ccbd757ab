"""Re-Pair compression of a token id sequence, with random access to the original.

Re-Pair replaces the most frequent adjacent pair with a new symbol until no pair repeats (Larsson
and Moffat 2000). This implementation replaces all frequent pairs in each pass and resolves overlaps
in favour of the more frequent pair, as the sequential algorithm would. The number of passes is
logarithmic in the length of the longest repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from plateflow.llm import arrays

# A rule is stored as two symbols and a length, so replacing less frequent pairs saves no space.
MIN_PAIR_FREQUENCY = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence and its Re-Pair rules.

    Symbol `first_rule + n` expands to `left[n]` and `right[n]`, for a total of `lengths[n]` ids.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        sequence = ids.astype(np.int32)
        first_rule = int(ids.max(initial=0)) + 1
        left = right = np.zeros(0, np.int32)
        lengths = np.ones(first_rule, np.int32)
        # A pair's count can only decrease, so infrequent pairs are skipped in later passes.
        is_candidate = np.ones(len(sequence), bool)
        while True:
            positions, pair_ids, counts = _find_frequent_pairs(
                sequence, np.flatnonzero(is_candidate[:-1]), len(lengths)
            )
            is_candidate[:] = False
            is_candidate[positions] = True
            selected = np.flatnonzero(
                _select_non_overlapping(positions, pair_ids, counts)
            )
            is_rule = np.bincount(pair_ids[selected]) >= MIN_PAIR_FREQUENCY
            selected = selected[is_rule[pair_ids[selected]]]
            if not len(selected):
                return cls(first_rule, left, right, lengths[first_rule:], sequence)

            positions = positions[selected]
            rule_ids = (np.cumsum(is_rule) - 1)[pair_ids[selected]]
            rule_positions = np.empty(is_rule.sum(), np.int64)
            rule_positions[rule_ids] = positions
            new_left = sequence[rule_positions]
            new_right = sequence[rule_positions + 1]
            sequence[positions] = len(lengths) + rule_ids
            left = np.append(left, new_left)
            right = np.append(right, new_right)
            lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
            is_candidate[positions - 1] = True
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[positions + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            sequence = sequence[keep_indices]
            is_candidate = is_candidate[keep_indices]

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the original ids in `[start, stop)`, expanding only the overlapping rules."""
        start = max(start, 0)
        stop = min(stop, self._offsets[-1])
        if start >= stop:
            return np.zeros(0, "<u4")
        first = np.searchsorted(self._offsets, start, "right") - 1
        end = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:end]
        positions = self._offsets[first:end] - start
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            # Rule symbols written here are overwritten by their expansion in later iterations.
            ids[np.maximum(positions, 0)] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            rule_ids = symbols[nonterminals] - self.first_rule
            positions = positions[nonterminals]
            left = self.left[rule_ids]
            right = self.right[rule_ids]
            right_starts = positions + self._symbol_lengths[left]
            in_range = np.concatenate([right_starts > 0, right_starts < len(ids)])
            symbols = np.concatenate([left, right])[in_range]
            positions = np.concatenate([positions, right_starts])[in_range]
        return ids

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int32), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return arrays.counts_to_offsets(self._symbol_lengths[self.sequence])


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `positions` that start a frequent pair, with each pair's id and count."""
    pairs = sequence[positions].astype(np.int64) * num_symbols + sequence[positions + 1]
    position_bits = len(sequence).bit_length()
    if (num_symbols * num_symbols).bit_length() + position_bits < 64:
        # Sorting with the position packed into the low bits is several times faster than argsort.
        packed = np.sort(pairs << position_bits | positions)
        pairs = packed >> position_bits
        positions = packed & (1 << position_bits) - 1
    else:
        order = np.argsort(pairs)
        pairs, positions = pairs[order], positions[order]
    starts = np.flatnonzero(arrays.is_run_start(pairs))
    counts = np.diff(starts, append=len(pairs))
    starts = starts[counts >= MIN_PAIR_FREQUENCY]
    counts = counts[counts >= MIN_PAIR_FREQUENCY]
    pair_ids = np.full(len(sequence), -1, np.int32)
    pair_ids[positions[arrays.concat_ranges(starts, counts)]] = np.repeat(
        np.arange(len(counts)), counts
    )
    positions = np.flatnonzero(pair_ids >= 0)
    return positions, pair_ids[positions], counts[pair_ids[positions]]


def _select_non_overlapping(
    positions: np.ndarray, pair_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a mask of non-overlapping occurrences, preferring more frequent pairs."""
    # Hashing the pair ids breaks ties without long dependency chains. Position parity selects
    # every other pair in a run.
    priority = (
        counts << 32
        | (pair_ids.astype(np.int64) * 0x9E3779B1 & 0x7FFFFFFF) << 1
        | ~positions & 1
    )
    overlaps_next = np.diff(positions) == 1
    outranks_next = priority[:-1] > priority[1:]
    is_selected = np.zeros(len(positions), bool)
    is_available = np.ones(len(positions), bool)
    for _ in range(3):
        is_local_max = is_available.copy()
        is_local_max[:-1] &= ~(overlaps_next & is_available[1:] & ~outranks_next)
        is_local_max[1:] &= ~(overlaps_next & is_available[:-1] & outranks_next)
        is_selected |= is_local_max
        is_available &= ~is_local_max
        is_available[:-1] &= ~(overlaps_next & is_local_max[1:])
        is_available[1:] &= ~(overlaps_next & is_local_max[:-1])
    return is_selected
