"""Detect benchmark contamination in training documents, including edited or reworded items.

Each item's rare word n-grams are its seeds. Rarity is based on the corpus frequency of the
individual words rather than of the n-gram, so an item that leaked into thousands of documents keeps
its seeds. Documents are joined to items on seeds, and candidates are verified by Smith-Waterman
alignment of the surrounding passage. Items with identical seeds form a group, and a document must
match the group before it is joined to the members. Only seed hits and the texts of candidate
documents are shuffled.

After the first word, an alignment's score increases only through pairs of matching words with at
most one word between them. These pairs are used as seeds, and the pruned pairs alone cannot reach
the score threshold, so no edit pattern can hide a match that reaches it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm import arrays
from plateflow.llm.corpus import coalesce_empty, row_key, anti_join_rows
from plateflow.llm.workers import map_batches
from plateflow.operators.joins import broadcast_if_small, lookup_join
from plateflow.sources.scratch import stage, staged

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Maximum score gain of a matching word, keyed by its distance from the previous matching word.
_PAIR_GAINS = {1: MATCH, 2: MATCH + max(MISMATCH, GAP)}
# Fraction of the required score assumed to come from common pairs. Affects performance only.
_ASSUMED_FRACTION = 0.75

# Caps the broadcast filter at 16 MB. Larger benchmarks only send more false positives to the join.
_MAX_FILTER_BITS = 1 << 27
# Smoothing prior added to the corpus word count, so words do not look common in a tiny corpus.
_PRIOR_WORDS = 1_000_000

_ALIGNMENT_SCHEMA = "row_key long, doc_id long, item_id long, size int, score int, first_word int, end_word int"


@dataclass(frozen=True)
class MatchConfig:
    """Seed selection parameters and alignment score thresholds.

    The match threshold is `min_similarity` times the score of an exact copy. It is at least the
    score of `min_words` matching words (or of the whole item) and at most that of `sure_words`.

    An n-gram of `seed_words` words found in more than `template_items` items is template text,
    unless the item has no more specific n-gram. Template text alone must reach `min_similarity`.
    It counts towards `sure_words` if the document also has `seeds_needed` rare, item-specific
    n-grams: those with at least `seed_bits` of surprisal, or among the item's `rarest_seeds`.
    """

    seed_words: int = 3
    seed_bits: float = 22.0
    rarest_seeds: int = 8
    template_items: int = 16
    seeds_needed: int = 2
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def similar_score(self, size: int) -> int:
        """Return the match threshold for a `size`-word item, valid even for template text."""
        return math.ceil(
            MATCH * min(max(size * self.min_similarity, self.min_words), size)
        )

    def least_score(self, size: int) -> int:
        """Return the match threshold for a document that contains item-specific text."""
        return min(self.similar_score(size), MATCH * self.sure_words)


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return matching (doc_id, item_id) pairs with score, first_word, end_word and similarity.

    Words are runs of letters and digits, compared in lowercase. The matched span is given as word
    offsets, end exclusive, and ties resolve to the earliest span. Null or empty texts and items
    shorter than a seed never match. Documents and items with null or duplicate ids are all
    compared, and duplicate rows are reported once. Other columns are ignored. The result is empty
    if either table is empty.
    """
    return _find_matches(docs, benchmark, rule).drop("row_key").distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns.

    Rows with a null or duplicate doc_id are evaluated individually on their text.
    """
    return anti_join_rows(docs, _find_matches(docs, benchmark, rule), row_key())


@staged
def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig
) -> DataFrame:
    """Find candidates by seed, then align the actual texts, so key collisions are harmless."""
    texts = _select_keyed_texts(docs)
    item_texts = _select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    items = stage(
        map_batches(
            item_texts,
            _build_word_hash_lists,
            "item long, item_id long, words array<long>",
        )
    )
    items = stage(_with_rarity(items, texts, rule))
    members = stage(_build_seed_groups(items, rule))
    groups = members.dropDuplicates(["group"])
    exploded_seeds = F.inline(F.arrays_zip("grams", "gains")).alias("gram", "gain")
    seeds = stage(groups.select("group", "needed", exploded_seeds))

    hits = lookup_join(
        _find_seed_hits(texts.drop("doc_id"), seeds, rule.seed_words), seeds, "gram"
    )
    group_hits = hits.groupBy("row_key", "group", "needed").agg(
        F.collect_set("at").alias("hits"),
        F.sum(F.least("gain", "worth")).alias("gained"),
    )
    group_hits = group_hits.filter(F.col("gained") >= F.col("needed"))
    pairs = lookup_join(
        group_hits, members.select("group", "item", "specific"), "group"
    )
    pairs = pairs.groupBy("row_key", "item").agg(
        F.flatten(F.collect_list("hits")).alias("hits"),
        F.max("specific").alias("specific"),
    )
    candidate_items = F.struct("item_id", "words", "shared", "hits", "specific")
    candidate_items = F.collect_list(candidate_items).alias("tried")
    candidates = stage(
        lookup_join(pairs, items, "item").groupBy("row_key").agg(candidate_items)
    )

    candidate_texts = lookup_join(
        texts, broadcast_if_small(candidates.select("row_key")), "row_key", "left_semi"
    )
    matches = _align_candidates(
        lookup_join(candidate_texts, candidates, "row_key"), rule
    )
    return matches.withColumn(
        "similarity", F.col("score") / (MATCH * F.col("size"))
    ).drop("size")


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), F.col("doc_id").cast("long"), coalesce_empty("text"))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end offsets in `passage`.

    Each cell packs its score into the high bits and its start offset into the low bits, so no
    traceback is needed. Gaps within a row use a running maximum, so each row is vectorized.
    """
    columns = np.arange(len(passage) + 1)
    gap_costs = -GAP * columns << 32
    row = best = columns
    for word in item:
        cells = np.maximum(columns, row + (GAP << 32))
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        cells[1:] = np.maximum(cells[1:], diagonal)
        row = np.maximum.accumulate(cells + gap_costs) - gap_costs
        best = np.maximum(best, row)
    end = int(np.argmax(best >> 32))
    return int(best[end] >> 32), int(best[end] & 0xFFFFFFFF), end


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_to_bytes(pc.utf8_lower(texts))
    word_mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # UTF-8 lead bytes of Latin-1 symbols and U+2000 to U+2FFF: spaces, quotes, dashes and symbols.
    for lead_byte, length in (0xC2, 2), (0xE2, 3):
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return arrays.hash_words(data, offsets, word_mask)


def _build_word_hash_lists(keys: pa.Array, ids: pa.Array, texts: pa.Array) -> list:
    words, offsets = _words(texts)
    return [keys, ids, pa.ListArray.from_arrays(offsets, words.view(np.int64))]


def _build_membership_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a one-hash Bloom filter of the single-column `hashes` and return its predicate."""
    num_bits = min(256 * max(hashes.count(), 1), _MAX_FILTER_BITS)
    slots = hashes.select(F.pmod(hashes[0], F.lit(num_bits)).alias("slot"))
    block_masks = slots.groupBy(F.shiftright("slot", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63)))")
    )
    block_indices, masks = block_masks.toArrow().columns
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[block_indices.to_numpy()] = masks.to_numpy()
    broadcast_bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(values: np.ndarray) -> np.ndarray:
        slot = values % num_bits
        return (broadcast_bitmap.value[slot >> 6] >> (slot & 63) & 1).astype(bool)

    return might_contain


def _compute_word_surprisal(vocabulary: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the surprisal (`bits`) of each vocabulary `word` from its corpus frequency."""
    maybe_in_vocabulary = _build_membership_filter(vocabulary)

    def count_words(batch: pa.Array) -> list:
        words = _words(batch)[0].view(np.int64)
        # Words rejected by the filter are counted together under a null key.
        return pc.value_counts(
            pa.array(words, mask=~maybe_in_vocabulary(words))
        ).flatten()

    counts = map_batches(texts.select("text"), count_words, "word long, uses long")
    counts = stage(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    total = (counts.agg(F.sum("uses")).first()[0] or 0) + _PRIOR_WORDS
    surprisal = F.log2(total / (F.coalesce("uses", F.lit(0)) + 1))
    return vocabulary.join(counts, "word", "left").select(
        "word", surprisal.alias("bits")
    )


def _with_rarity(items: DataFrame, texts: DataFrame, rule: MatchConfig) -> DataFrame:
    """Add word surprisal (`bits`) and template flags (`shared`); drop items without n-grams."""
    ngram_size = rule.seed_words

    def extract_ngrams(keys: pa.Array, word_lists: pa.ListArray) -> list:
        words = word_lists.flatten().to_numpy()
        offsets = arrays.counts_to_offsets(word_lists.value_lengths().to_numpy())
        ngrams = arrays.hash_ngrams(words.view(np.uint64), ngram_size)
        starts, row_indices = _drop_cross_document_ngrams(
            np.arange(len(ngrams)), offsets, ngram_size
        )
        return [keys.take(row_indices), starts - offsets[row_indices], ngrams[starts]]

    def collect_by_position(df: DataFrame, column: str) -> DataFrame:
        values = F.sort_array(F.collect_list(F.struct("at", column)))[column]
        return df.groupBy("item").agg(values.alias(column))

    ngrams = map_batches(
        items.select("item", "words"), extract_ngrams, "item long, at int, gram long"
    )
    items_per_ngram = ngrams.groupBy("gram").agg(
        F.count_distinct("item").alias("n_items")
    )
    counts = collect_by_position(
        lookup_join(ngrams, items_per_ngram, "gram"), "n_items"
    )
    template_threshold = F.greatest(F.array_min("n_items"), F.lit(rule.template_items))
    limits = F.array_repeat(template_threshold, F.size("n_items"))
    is_shared = F.zip_with("n_items", limits, lambda count, limit: count > limit).alias(
        "shared"
    )

    words = items.select("item", F.posexplode("words").alias("at", "word"))
    scored_words = lookup_join(
        words, _compute_word_surprisal(words.select("word").distinct(), texts), "word"
    )
    return items.join(collect_by_position(scored_words, "bits"), "item").join(
        counts.select("item", is_shared), "item"
    )


def _build_seed_groups(items: DataFrame, rule: MatchConfig) -> DataFrame:
    """Build each item's seed sets (`grams`, `gains`, `needed`). Identical sets share a `group`."""

    def build_seed_sets(keys: pa.Array, *columns: pa.ListArray) -> list:
        rows = []
        for key, *lists in zip(keys.to_pylist(), *columns):
            rows += [
                (key, *seeds)
                for seeds in _generate_seed_sets(
                    *map(_list_scalar_to_numpy, lists), rule
                )
            ]
        return _rows_to_columns(rows, 5)

    schema = (
        "item long, specific boolean, grams array<long>, gains array<long>, needed int"
    )
    seed_sets = map_batches(
        items.select("item", "words", "bits", "shared"), build_seed_sets, schema
    )
    return seed_sets.withColumn("group", F.xxhash64("grams", "needed"))


def _generate_seed_sets(
    words: np.ndarray, surprisal: np.ndarray, is_shared: np.ndarray, rule: MatchConfig
) -> Iterator[tuple]:
    """Yield an item's seed sets, each prefixed by whether a hit indicates item-specific text."""
    min_score = rule.least_score(len(words))
    similar_score = rule.similar_score(len(words))
    is_template = _template_word_mask(is_shared, rule)
    pairs = _enumerate_word_pairs(len(words))
    if min_score == similar_score or not is_template.any():
        yield True, *_select_rare_pairs(words, surprisal, is_template, pairs, min_score)
        return
    non_template_pairs = pairs[:, ~is_template[pairs[:2]].any(axis=0)]
    yield False, *_select_rare_pairs(
        words, surprisal, is_template, pairs, similar_score
    )
    yield False, *_select_rare_pairs(
        words, surprisal, is_template, non_template_pairs, min_score
    )
    yield True, *_select_rare_ngrams(words, surprisal, ~is_shared, rule)


def _enumerate_word_pairs(size: int) -> np.ndarray:
    """Return the pairs in `size` words as three rows: first index, second index and score gain."""
    steps = _PAIR_GAINS.items()
    pairs = [
        (i, i + distance, gain)
        for distance, gain in steps
        for i in range(size - distance)
    ]
    return np.array(pairs, np.int64).reshape(-1, 3).T


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = ~first.view(np.uint64) * arrays.GOLDEN_RATIO_64 + second.view(np.uint64)
    return arrays.mix64(combined).view(np.int64)


def _select_rare_pairs(
    words: np.ndarray,
    surprisal: np.ndarray,
    is_template: np.ndarray,
    pairs: np.ndarray,
    score: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return seeds from `pairs`, their gains, and the minimum seed gain needed to reach `score`."""
    first, second, gains = pairs

    def max_total_gain(pair_mask: np.ndarray) -> int:
        gain_by_word = np.zeros(len(words), np.int64)
        np.maximum.at(gain_by_word, second[pair_mask], gains[pair_mask])
        return int(gain_by_word.sum())

    # Pruned pairs are assumed to match. Pruning a short template stops its copies from joining to
    # every item. Pruning the few item-specific words next to a long one keeps its items' seeds equal.
    in_template = is_template[first] & is_template[second]
    pruned = min(in_template, ~in_template, key=max_total_gain)
    required_gain = score - MATCH
    if max_total_gain(pruned) + MATCH >= required_gain:
        pruned[:] = False
    order = np.argsort(surprisal[first] + surprisal[second], kind="stable")
    order = order[~pruned[order]]
    pruning_budget = _ASSUMED_FRACTION * (required_gain - max_total_gain(pruned))
    pruned[order[np.cumsum(gains[order]) <= pruning_budget]] = True

    # Adjacent pairs are listed first, so deduplication keeps each pair's highest gain.
    hashes = _hash_pairs(words[first], words[second])
    seeds, first_indices = np.unique(hashes[~pruned], return_index=True)
    return seeds, gains[~pruned][first_indices], required_gain - max_total_gain(pruned)


def _template_word_mask(is_shared: np.ndarray, rule: MatchConfig) -> np.ndarray:
    return np.convolve(is_shared, np.ones(rule.seed_words)) > 0


def _select_rare_ngrams(
    words: np.ndarray, surprisal: np.ndarray, mask: np.ndarray, rule: MatchConfig
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the rare n-grams within `mask`, a gain of 1 for each, and the required hit count."""
    ngrams = arrays.hash_ngrams(words.view(np.uint64), rule.seed_words)
    ngrams, first_indices = np.unique(ngrams[mask], return_index=True)
    ngram_surprisal = np.convolve(surprisal, np.ones(rule.seed_words), "valid")[mask][
        first_indices
    ].round(6)
    is_rare = ngram_surprisal >= rule.seed_bits
    is_rare[np.argsort(-ngram_surprisal, kind="stable")[: rule.rarest_seeds]] = True
    return (
        ngrams[is_rare],
        np.ones_like(ngrams[is_rare]),
        min(int(is_rare.sum()), rule.seeds_needed),
    )


def _list_scalar_to_numpy(entry: pa.ListScalar) -> np.ndarray:
    return entry.values.to_numpy(zero_copy_only=False)


def _rows_to_columns(rows: list[tuple], num_columns: int) -> list[list]:
    return [[row[i] for row in rows] for i in range(num_columns)]


def _find_seed_hits(texts: DataFrame, seeds: DataFrame, ngram_size: int) -> DataFrame:
    """Return each candidate seed hit's hash (`gram`), word offset (`at`) and gain (`worth`)."""
    may_be_seed = _build_membership_filter(seeds.select("gram"))

    def generate_ngrams(words: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        yield arrays.hash_ngrams(words, ngram_size), ngram_size, 1
        for distance, gain in _PAIR_GAINS.items():
            yield _hash_pairs(words[:-distance], words[distance:]), distance + 1, gain

    def find_hits(keys: pa.Array, batch: pa.Array) -> list:
        words, offsets = _words(batch)
        hits = []
        for ngrams, span, gain in generate_ngrams(words):
            starts, row_indices = _drop_cross_document_ngrams(
                np.flatnonzero(may_be_seed(ngrams)), offsets, span
            )
            hits.append(
                (
                    row_indices,
                    ngrams[starts],
                    starts - offsets[row_indices],
                    np.full(len(starts), gain),
                )
            )
        row_indices, *columns = map(np.concatenate, zip(*hits))
        return [keys.take(row_indices), *columns]

    return map_batches(texts, find_hits, "row_key long, gram long, at int, worth int")


def _drop_cross_document_ngrams(
    starts: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram `starts` that do not cross a document boundary, and their row indices."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + ngram_size <= offsets[row_indices + 1]
    return starts[in_bounds], row_indices[in_bounds]


def _align_candidates(candidates: DataFrame, rule: MatchConfig) -> DataFrame:
    """Align each document with its candidate items (`tried`) and return the matching pairs."""

    def align_batch(
        keys: pa.Array, ids: pa.Array, texts: pa.Array, items: pa.ListArray
    ) -> list:
        words, offsets = _words(texts)
        row_indices = pc.list_parent_indices(items).to_pylist()
        matches = []
        for row, item_id, *lists, has_specific_hit in zip(
            row_indices, *items.flatten().flatten()
        ):
            item, is_shared, hits = map(_list_scalar_to_numpy, lists)
            document = words[offsets[row] : offsets[row + 1]].view(np.int64)
            if alignment := _find_item_match(
                item, is_shared, document, np.sort(hits), has_specific_hit.as_py(), rule
            ):
                pair = keys[row].as_py(), ids[row].as_py(), item_id.as_py()
                matches.append((*pair, len(item), *alignment))
        return _rows_to_columns(matches, 7)

    return map_batches(candidates, align_batch, _ALIGNMENT_SCHEMA)


def _find_item_match(
    item: np.ndarray,
    is_shared: np.ndarray,
    document: np.ndarray,
    hits: np.ndarray,
    has_specific_hit: bool,
    rule: MatchConfig,
) -> tuple[int, int, int] | None:
    """Return the best alignment, or None if it scores too low or relies on a short template."""
    min_score = rule.least_score(len(item))
    best = _find_best_alignment(item, document, hits, min_score)
    if best is None or has_specific_hit or best[0] >= rule.similar_score(len(item)):
        return best
    masked_item = np.where(_template_word_mask(is_shared, rule), 0, item)
    return (
        best if _find_best_alignment(masked_item, document, hits, min_score) else None
    )


def _find_best_alignment(
    item: np.ndarray, document: np.ndarray, hits: np.ndarray, min_score: int
) -> tuple[int, int, int] | None:
    """Return the best alignment around `hits`, or None if it scores below `min_score`."""
    # Gap penalties cancel the score of even a perfect match within this many words.
    radius = len(item) * (1 + MATCH // -GAP)
    alignments = []
    for cluster in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * radius) + 1):
        passage_start = max(int(cluster[0]) - radius, 0)
        passage = document[passage_start : cluster[-1] + radius]
        if _alignment_upper_bound(item, passage) < min_score:
            continue
        score, start, end = align(item, passage)
        if score >= min_score:
            alignments.append((score, passage_start + start, passage_start + end))
    return max(alignments, key=lambda alignment: alignment[0], default=None)


def _alignment_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return a cheap upper bound on the `align` score, counting any word in `item` as a match."""
    sorted_words = np.sort(item)
    is_match = (
        sorted_words.take(sorted_words.searchsorted(passage), mode="clip") == passage
    )
    sums = np.where(is_match, MATCH, max(MISMATCH, GAP)).cumsum()
    return int((sums - np.minimum.accumulate(np.minimum(sums, 0))).max(initial=0))
