"""Near-duplicate detection using bottom-k sketches, verified by exact Jaccard similarity.

All shingles are hashed with a single function, and a document's sketch is its k smallest hashes.
Documents with identical shingle sets are deduplicated to one representative. An inverted index on
the sketch values generates candidate pairs, the k smallest values in the union of two sketches
estimate their similarity, and pairs that may reach the threshold are verified on their full sets.

Similar sketches share many values, so each document is indexed only by its rarest ones (prefix
filtering), which keeps boilerplate out of the index. Posting lists that are still oversized are not
self-joined. Their documents are reindexed on their full shingle sets, compared with the hub of each
list, and compared further only where a match could still merge two different groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm import arrays, corpus
from plateflow.llm.workers import map_batches
from plateflow.operators.graphs import connected_components
from plateflow.operators.joins import lookup_join, tiled_join
from plateflow.sources.scratch import shuffles_released, stage, staged

# Maximum size of a posting list that is self-joined to generate candidate pairs.
SHORT_POSTING_LIST_SIZE = 4

_PAIR_KEYS = ["doc_id", "other_id"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    `miss_rate` bounds the sketches' false negative rate for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def reached(self, intersection_size, union_size):
        """Check `intersection_size / union_size >= threshold` exactly, for integers or Columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    @property
    def least_agreement(self) -> int:
        """Minimum overlap a matching pair has in its union sketch, allowing for `miss_rate`."""
        size = self.sketch_size
        p = Fraction(self.threshold)
        pmf = (comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))


@staged
def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per doc_id with n_shingles, component_id (its group's smallest id) and kept.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text shorter than the shingle
    width yields one shingle; null or blank text yields none and forms a singleton group. Rows are
    read with `deduplicate_texts_by_id`, so other columns are ignored. Empty input returns no rows.
    """
    texts = corpus.deduplicate_texts_by_id(docs)
    sketches = stage(_build_sketches(texts, rule.shingle_words, rule.sketch_size))
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    canonical = stage(
        non_empty.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    distinct = sketches.join(
        canonical.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"
    )

    components = _find_duplicate_components(texts, distinct, rule)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    groups = canonical.join(
        lookup_join(components, min_ids, "component"), "node", "left"
    )
    component_id = F.coalesce("smallest", "node", "doc_id")
    return lookup_join(sketches, groups, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each group, preserving all columns.

    A row with a null or duplicate id is treated as a separate document, with `row_key` as its
    surrogate key and tiebreaker. Among rows with the same id and text, only the one that sorts
    first when cast to a string is considered.
    """
    unique, ambiguous = corpus.split_by_id_uniqueness(docs)
    row = F.struct("*")
    ambiguous = ambiguous.select(
        corpus.row_key().alias("doc_id"), row.alias("row")
    ).groupBy("doc_id")
    ambiguous = stage(
        ambiguous.agg(F.min_by("row", F.col("row").cast("string")).alias("row"))
    )
    texts = corpus.select_texts(unique).unionByName(
        ambiguous.select("doc_id", "row.text")
    )
    with shuffles_released(docs.sparkSession):
        duplicates = stage(
            _select_duplicates_to_drop(near_duplicate_groups(texts, rule), ambiguous)
        )
    deduped_ambiguous = corpus.anti_join_documents(ambiguous, duplicates).select(
        "row.*"
    )
    return corpus.anti_join_documents(unique, duplicates).union(deduped_ambiguous)


def _select_duplicates_to_drop(groups: DataFrame, rekeyed: DataFrame) -> DataFrame:
    """Return the rows of `groups` to drop, ranking `rekeyed` documents by their original id."""
    id_mapping = rekeyed.select(
        "doc_id", F.struct(F.col("row.doc_id").cast("long").alias("id"))
    )
    members = groups.join(id_mapping.toDF("doc_id", "given"), "doc_id", "left")
    source_id = F.when(F.col("given").isNull(), F.col("doc_id")).otherwise(
        F.col("given.id")
    )
    keep_id = F.min_by(
        "doc_id", F.struct(source_id.isNull(), source_id, "doc_id")
    ).alias("doc_id")
    return groups.join(
        members.groupBy("component_id").agg(keep_id), "doc_id", "left_anti"
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    data, offsets = arrays.flatten_to_bytes(pc.ascii_lower(texts))
    word_hashes, word_offsets = arrays.hash_words(
        data, offsets, ~arrays.is_ascii_space(data)
    )
    shingles = arrays.hash_ngrams(word_hashes, width)
    sets = []
    for start, end in pairwise(word_offsets.tolist()):
        if end - start < width:
            sets.append(arrays.hash_ngrams(word_hashes[start:end], max(end - start, 1)))
        else:
            hashes = np.sort(shingles[start : end - width + 1])
            sets.append(hashes[arrays.is_run_start(hashes)])
    return sets


def _build_sketches(texts: DataFrame, width: int, size: int | None) -> DataFrame:
    """Return each shingle set's `size` smallest hashes (all if None) and 128-bit fingerprint."""

    def sketch_batch(ids: pa.Array, batch: pa.Array) -> list:
        sets = build_shingle_sets(batch, width)
        fingerprints = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
        return [
            ids,
            list(map(len, sets)),
            fingerprints,
            [hashes[:size] for hashes in sets],
        ]

    schema = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
    return map_batches(texts, sketch_batch, schema)


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `component`) for each document that matches a different shingle set."""
    postings = stage(
        _build_postings(sketches, rule, F.col("remaining") >= rule.least_agreement)
    )
    candidate_docs = corpus.semi_join_documents(texts, postings)
    candidate_docs = stage(candidate_docs.join(sketches.drop("fingerprint"), "doc_id"))
    index = stage(_with_posting_list_stats(postings))
    short_lists = index.filter(F.col("members") <= SHORT_POSTING_LIST_SIZE).select(
        "value", "doc_id"
    )
    direct_pairs = short_lists.join(short_lists.toDF("value", "other_id"), "value")
    direct_pairs = direct_pairs.filter(F.col("doc_id") > F.col("other_id")).select(
        *_PAIR_KEYS
    )

    skewed_ids = (
        index.filter(F.col("members") > SHORT_POSTING_LIST_SIZE)
        .select("doc_id")
        .distinct()
    )
    skewed_docs = candidate_docs.join(skewed_ids, "doc_id", "left_semi").select(
        "doc_id", "text"
    )
    full_sets = stage(_build_sketches(skewed_docs, rule.shingle_words, None))
    exact_index = stage(
        _with_posting_list_stats(stage(_build_postings(full_sets, rule, F.lit(False))))
    )
    hub_pairs = (
        exact_index.filter(F.col("doc_id") != F.col("hub"))
        .select("doc_id", "hub")
        .toDF(*_PAIR_KEYS)
    )

    edges = _confirm(direct_pairs.unionByName(hub_pairs), candidate_docs, rule)
    components = connected_components(edges)
    cross_edges = _confirm(
        _find_cross_group_candidates(exact_index, components, rule),
        candidate_docs,
        rule,
    )
    if cross_edges.isEmpty():
        return components
    return connected_components(
        components.toDF("node", "neighbour").unionByName(cross_edges)
    )


def _build_postings(
    sketches: DataFrame, rule: SimilarityConfig, keep_condition: Column
) -> DataFrame:
    """Index each document by the values that could be the rarest it shares with a match.

    `remaining` counts the document's values from the current one to its most frequent, an upper
    bound on the pair's overlap. A posting is kept if `remaining / n_shingles` reaches the
    threshold or `keep_condition` is true.
    """
    values = sketches.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    shared_values = values.groupBy("value").count().filter(F.col("count") > 1)
    doc_window = Window.partitionBy("doc_id")
    ranked = lookup_join(values, shared_values, "value").withColumns(
        {
            "remaining": F.row_number().over(
                doc_window.orderBy(F.desc("count"), "value")
            ),
            "own": F.col("n_shingles") - F.count("*").over(doc_window),
        }
    )
    in_prefix = keep_condition | rule.reached(
        F.col("remaining").cast("long"), F.col("n_shingles")
    )
    return ranked.filter(in_prefix).drop("count")


def _with_posting_list_stats(postings: DataFrame) -> DataFrame:
    """Add each posting list's length (`members`), minimum set size (`smallest`) and `hub`.

    The hub is the document with the fewest unshared shingles. Singleton lists are dropped.
    """
    stats = postings.groupBy("value").agg(
        F.count("*").alias("members"),
        F.min("n_shingles").alias("smallest"),
        F.min(F.struct("own", "doc_id"))["doc_id"].alias("hub"),
    )
    return lookup_join(postings, stats.filter(F.col("members") > 1), "value")


def _find_cross_group_candidates(
    index: DataFrame, components: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return cross-group pairs in the same posting list whose `remaining` counts allow a match.

    At least one document in each pair is outside the hub's group, so only those documents are
    needed on the probe side of the join.
    """

    def can_match(overlap: Column, other_size_col: str) -> Column:
        overlap = overlap.cast("long")
        return rule.reached(
            overlap, F.col("n_shingles") + F.col(other_size_col) - overlap
        )

    for id_col, group_col in ("doc_id", "group"), ("hub", "hub_group"):
        index = lookup_join(index, components.toDF(id_col, group_col), id_col, "left")
        index = index.withColumn(group_col, F.coalesce(group_col, id_col))
    is_probe = F.col("group") != F.col("hub_group")
    probes = index.filter(is_probe & can_match(F.col("remaining"), "smallest"))
    targets = index.filter(F.col("doc_id") != F.col("hub")).select(
        "value",
        "members",
        F.col("doc_id").alias("other_id"),
        F.struct("group", "remaining", "n_shingles", is_probe.alias("searches")).alias(
            "other"
        ),
    )
    pairs = tiled_join(probes, targets, ["value"], "members", "other_id").filter(
        (F.col("group") != F.col("other.group"))
        & (~F.col("other.searches") | (F.col("doc_id") > F.col("other_id")))
        & can_match(F.least("remaining", "other.remaining"), "other.n_shingles")
    )
    return pairs.select(*_PAIR_KEYS)


def _confirm(
    pairs: DataFrame, suspects: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Filter `pairs` by estimated, then exact, similarity and return (node, neighbour) edges."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        lookup = suspects.select("doc_id", column)
        return lookup_join(
            lookup_join(df, lookup, "doc_id"),
            lookup.toDF("other_id", "other"),
            "other_id",
        )

    def count_overlap(
        ids: pa.Array, other_ids: pa.Array, *text_arrays: pa.Array
    ) -> list:
        sets = list(
            zip(
                *(
                    build_shingle_sets(texts, rule.shingle_words)
                    for texts in text_arrays
                )
            )
        )
        overlaps = [
            len(np.intersect1d(left, right, assume_unique=True)) for left, right in sets
        ]
        return [
            ids,
            other_ids,
            overlaps,
            [len(left) + len(right) for left, right in sets],
        ]

    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch", "other")), 1, rule.sketch_size
    )
    overlap = F.size(
        F.array_intersect(F.array_intersect("sketch", "other"), union_sketch)
    )
    candidates = join_both_sides(pairs.distinct(), "sketch").filter(
        (overlap >= rule.least_agreement) | rule.reached(overlap, F.size(union_sketch))
    )
    text_pairs = join_both_sides(candidates.select(*_PAIR_KEYS), "text").select(
        *_PAIR_KEYS, "text", "other"
    )
    counts = map_batches(
        text_pairs, count_overlap, "node long, neighbour long, both long, sum long"
    )
    is_match = rule.reached(F.col("both"), F.col("sum") - F.col("both"))
    return stage(counts.filter(is_match).select("node", "neighbour"))
