"""Exact substring deduplication using a suffix array built with prefix-free parsing.

The suffix array has one bucket per trigger (see `prefix_free`). The first pass shuffles only trigger
hashes, since singleton buckets need no sorting. Phrases in the remaining buckets are extracted with
their trailing text as contexts. Each bucket is then sorted by the actual bytes. Among suffixes that
match to the full depth, all but the first occurrence are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm import arrays
from plateflow.llm.corpus import deduplicate_texts_by_id
from plateflow.llm.prefix_free import PrefixFreeParser
from plateflow.llm.workers import map_batches, map_partitions
from plateflow.operators.joins import broadcast_if_small
from plateflow.sources.scratch import shuffles_released, stage, staged

# Skew threshold: buckets with more contexts than this (a few megabytes) are split across tasks.
LARGE_BUCKET = 20_000


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that also occurs earlier in the corpus.

    Earlier means a smaller doc_id, or a smaller start offset in the same text. Matches may overlap
    but never cross documents. Returns one row per doc_id with n_bytes, `removed` (the merged spans,
    as byte offsets `begin` and `end`) and `kept` (the remaining bytes, which may split a multi-byte
    character). Null text is treated as empty. Rows are read through `deduplicate_texts_by_id`, so
    other columns are ignored. Empty input returns an empty result.
    """
    texts = deduplicate_texts_by_id(docs)
    with shuffles_released(docs.sparkSession):
        spans = _find_repeated_spans(texts, PrefixFreeParser(min_bytes))
    schema = "doc_id long, n_bytes long, removed array<struct<begin: int, end: int>>, kept binary"
    return map_batches(
        texts.join(_hint_sort_merge_join(spans), "doc_id", "left"),
        _remove_spans,
        schema,
    )


def _hint_sort_merge_join(offsets: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an offsets table, so it can spill and bypasses the driver.

    Spark estimates the table's size from its compressed source files. Duplicates compress very well
    and each context yields dozens of suffixes, so gigabytes can be estimated as a few megabytes.
    """
    return offsets.hint("merge")


@staged
def _find_repeated_spans(texts: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    """Return the possibly overlapping duplicate `spans` for each document that has any."""
    shared_phrases = stage(_find_shared_phrases(texts, parsing))
    contexts = stage(
        _extract_contexts(
            texts.join(_hint_sort_merge_join(shared_phrases), "doc_id"), parsing
        )
    )
    bucket_sizes = contexts.groupBy("bucket").count()
    skewed_buckets = broadcast_if_small(
        stage(bucket_sizes.filter(F.col("count") > LARGE_BUCKET).select("bucket"))
    )
    regular_spans = _find_repeats_in_buckets(
        contexts.join(skewed_buckets, "bucket", "left_anti"), parsing
    )
    skewed_spans = _find_repeats_in_skewed_buckets(
        contexts.join(skewed_buckets, "bucket", "left_semi"), parsing
    )
    spans = regular_spans.unionByName(skewed_spans)
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans")
    )


def _find_shared_phrases(texts: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    """Return the packed positions (`places`) of phrases in non-singleton buckets, per document."""

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        known_shared = np.zeros(0, np.int64)
        for batch in batches:
            data, offsets = arrays.flatten_to_bytes(batch["text"])
            row, start, trigger = parsing.phrases(data, offsets)
            bucket = parsing.buckets(data, trigger)
            # If the task knows a bucket is shared, count one member and salt the rest to avoid skew.
            seen = pa.array(np.concatenate([known_shared, bucket]))
            first_index = pc.index_in(bucket, seen).to_numpy()
            is_duplicate = first_index != len(known_shared) + np.arange(len(bucket))
            is_shared = is_duplicate | (np.bincount(first_index)[first_index] > 1)
            known_shared = bucket[is_shared]
            ids = batch["doc_id"].to_numpy()[row]
            begin = start - offsets[row]
            bucket[is_duplicate] += (ids << 32 | begin)[is_duplicate]
            yield [bucket, ids, begin << 32 | (trigger - start) << 1 | is_shared]

    # Bit-packing three values into `place` shrinks the largest shuffle by a third.
    phrases = map_partitions(
        texts, extract_phrases, "bucket long, doc_id long, place long"
    )
    with_counts = phrases.withColumn(
        "members", F.count("*").over(Window.partitionBy("bucket"))
    )
    shared_phrases = with_counts.filter(
        (F.col("members") > 1) | (F.col("place").bitwiseAND(1) == 1)
    )
    return shared_phrases.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )


def _extract_contexts(texts: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    """Extract a context per position in `places`. Adjacent ones overlap, so they compress well."""

    def extract_batch(
        ids: pa.Array, text_batch: pa.Array, positions: pa.ListArray
    ) -> list:
        data, offsets = arrays.flatten_to_bytes(text_batch)
        row = pc.list_parent_indices(positions).to_numpy()
        packed = positions.flatten().to_numpy()
        begin = packed >> 32
        trigger_offset = (packed & 0xFFFFFFFF) >> 1
        start = offsets[row] + begin
        end = np.minimum(start + trigger_offset + parsing.depth, offsets[row + 1])
        content = data.tobytes()
        contexts = [
            content[low:high] for low, high in zip(start.tolist(), end.tolist())
        ]
        return [
            parsing.buckets(data, start + trigger_offset),
            contexts,
            trigger_offset,
            ids.take(row),
            begin,
        ]

    schema = "bucket long, context binary, lead int, doc_id long, begin int"
    return map_batches(texts, extract_batch, schema)


def _find_repeats_in_buckets(
    contexts: DataFrame, parsing: PrefixFreeParser
) -> DataFrame:
    """Return the duplicate span within each context, if any."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _rebatch_by_bucket(batches):
            batch = batch.sort_by([("doc_id", "ascending"), ("begin", "ascending")])
            data, offsets = arrays.flatten_to_bytes(batch["context"])
            low, high = parsing.repeated_bytes(data, offsets, batch["lead"].to_numpy())
            begin = batch["begin"].to_numpy()
            has_repeat = high > low
            yield [
                batch["doc_id"].filter(has_repeat),
                (begin + low)[has_repeat],
                (begin + high)[has_repeat],
            ]

    bucketed = contexts.repartition("bucket").sortWithinPartitions("bucket")
    return map_partitions(bucketed, find_spans, "doc_id long, begin int, end int")


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by bucket so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        pending = [combined.slice(last_bucket_start)]
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
    yield from pending


def _find_repeats_in_skewed_buckets(
    contexts: DataFrame, parsing: PrefixFreeParser
) -> DataFrame:
    """Find spans as `_find_repeats_in_buckets` does, for buckets too large for one task.

    Identical contexts are reduced map-side to their first occurrence. The remaining suffixes are
    then partitioned by all compared bytes, so only identical suffixes share a key.
    """
    distinct_contexts = stage(_get_first_occurrences(contexts, "context", "lead"))
    max_offset = F.length("context") - parsing.depth
    suffixes = distinct_contexts.withColumn(
        "into", F.explode(F.sequence(F.lit(0), max_offset))
    ).select(
        F.substring("context", F.col("into") + 1, parsing.depth).alias("context"),
        "doc_id",
        (F.col("begin") + F.col("into")).alias("begin"),
    )
    return _exclude_first_occurrences(contexts, distinct_contexts).union(
        _exclude_first_occurrences(
            suffixes, _get_first_occurrences(suffixes, "context")
        )
    )


def _get_first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    first = F.min(F.struct("doc_id", "begin")).alias("first")
    return df.groupBy(*keys).agg(first).select(*keys, "first.*")


def _exclude_first_occurrences(
    df: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    spans = df.select(
        "doc_id", "begin", (F.col("begin") + F.length("context")).alias("end")
    )
    return spans.join(
        _hint_sort_merge_join(first_occurrences), ["doc_id", "begin"], "left_anti"
    )


def _remove_spans(ids: pa.Array, texts: pa.Array, spans: pa.ListArray) -> list:
    data, offsets = arrays.flatten_to_bytes(texts)
    text_lengths = np.diff(offsets)
    row = pc.list_parent_indices(spans).to_numpy()
    begin, end = (field.to_numpy() for field in spans.flatten().flatten())
    order = np.argsort(row << 32 | begin)
    row, begin, end = (
        row[order],
        begin[order],
        np.minimum(end, text_lengths[row])[order],
    )

    max_end = np.maximum.accumulate(row << 32 | end)
    is_new_span = np.ones(len(row), bool)
    is_new_span[1:] = (row << 32 | begin)[1:] > max_end[:-1]
    row = row[is_new_span]
    begin = begin[is_new_span]
    end = max_end[np.roll(is_new_span, -1)] & 0xFFFFFFFF
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    merged_spans = pa.StructArray.from_arrays(
        [begin, end.astype(np.int32)], ["begin", "end"]
    )

    boundaries = (np.column_stack([begin, end]) + offsets[row, None]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    retained_offsets = offsets - arrays.counts_to_offsets(end - begin)[span_offsets]
    removed_spans = pa.ListArray.from_arrays(span_offsets, merged_spans)
    return [
        ids,
        text_lengths,
        removed_spans,
        arrays.binary_array(retained_bytes, retained_offsets),
    ]
