"""Store a corpus as a single stream of token ids in Re-Pair compressed shards.

    <folder>/part-00000007.rpg  concatenated shards, in ascending doc_id order
    <folder>/index/             Parquet: each shard's file, offset, length, start and n_tokens

Each shard contains whole documents and has its own grammar. It consists of a header, the doc_ids as
64-bit integers, and five bit-packed arrays: the document lengths, the rules' left symbols, right
symbols and expansion lengths, and the compressed sequence. All numbers are little-endian. The index
is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import arrays, storage
from plateflow.llm.corpus import select_texts
from plateflow.llm.tokens.grammar import Grammar
from plateflow.llm.tokens.words import (
    WordEncoder,
    build_library_encoder,
    broadcast_tokenizer,
)
from plateflow.llm.workers import map_partitions
from plateflow.operators import running
from plateflow.operators.joins import get_shuffle_partitions
from plateflow.sources import files
from plateflow.sources.scratch import scratch_scope, stage

_MAGIC = b"RPG1"
# Magic bytes, first rule symbol, document count and null doc_id count (nulls sort first).
_HEADER = struct.Struct("<4sIII")
# Element count and bit width of a packed array.
_ARRAY_HEADER = struct.Struct("<IB")


@dataclass(frozen=True)
class Shard:
    """Consecutive documents with their ids, token counts (`sizes`) and compressed tokens."""

    doc_ids: pa.Array
    sizes: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        grammar = self.grammar
        header = _HEADER.pack(
            _MAGIC, grammar.first_rule, len(self.sizes), self.doc_ids.null_count
        )
        doc_ids = self.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
        packed = map(
            _pack,
            [
                self.sizes,
                grammar.left,
                grammar.right,
                grammar.lengths,
                grammar.sequence,
            ],
        )
        return b"".join([header, doc_ids, *packed])

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        stream = io.BytesIO(content)
        magic, first_rule, doc_count, null_count = _HEADER.unpack(
            stream.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        raw_doc_ids = np.frombuffer(stream.read(8 * doc_count), "<i8")
        sizes, *grammar_arrays = (_unpack(stream) for _ in range(5))
        doc_ids = pa.array(raw_doc_ids, mask=np.arange(doc_count) < null_count)
        return cls(doc_ids, sizes, Grammar(first_rule, *grammar_arrays))


def write_token_store(
    docs_df: DataFrame,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
    eos_token_id: int = 1,
    shard_tokens: int = 1 << 20,
) -> str:
    """Tokenize each text in full, append `eos_token_id`, write the store and return its folder.

    Each row is one document, and a null text produces only the EOS token. Rows are sorted by doc_id
    (nulls first), then by text. Other columns are ignored. A shard ends at the first document that
    brings it to at least `shard_tokens` tokens. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    folder = storage.resolve_output_folder(spark, out_dir, "tokens")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        shards = _build_shards(
            batches, _get_encoder(tokenizer_broadcast.value), eos_token_id, shard_tokens
        )
        if (first_shard := next(shards, None)) is None:
            return
        path = storage.partition_file_path(folder, ".rpg")
        index_entries = []
        with storage.create_file(path) as stream:
            for shard in chain([first_shard], shards):
                offset, length = stream.tell(), stream.write(shard.to_bytes())
                index_entries.append(
                    (path.rpartition("/")[2], offset, length, shard.sizes.sum())
                )
        yield zip(*index_entries)

    sorted_df = (
        select_texts(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "file string, offset long, length long, n_tokens long"
    with scratch_scope():
        shards_df = stage(map_partitions(sorted_df, write_partition, schema))
        n_tokens = F.col("n_tokens")
        index_df = running.with_running_aggregates(
            shards_df, [], ["file", "offset"], start=running.total(n_tokens)
        )
        index_df.withColumn("start", F.col("start") - n_tokens).write.parquet(
            f"{folder}/index"
        )
    return folder


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's doc_id, `start` offset in the stream and `ids` (little-endian uint32)."""
    folder = files.qualify_path(spark, folder)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard_start, shard in _load_shards(folder, batches):
            doc_offsets = arrays.counts_to_offsets(shard.sizes)
            ids = arrays.binary_array(
                shard.grammar.expand(0, doc_offsets[-1]), 4 * doc_offsets
            )
            yield [shard.doc_ids, shard_start + doc_offsets[:-1], ids]

    index_df = spark.read.parquet(f"{folder}/index")
    repartitioned_df = index_df.repartition(
        get_shuffle_partitions(index_df), "file", "offset"
    )
    return map_partitions(
        repartitioned_df, decode_partition, "doc_id long, start long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in `[start, stop)` as one (`start`, `ids`) row per overlapping shard.

    Other shards are skipped, and only the requested range is decompressed within each shard.
    """
    folder = files.qualify_path(spark, folder)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard_start, shard in _load_shards(folder, batches):
            ids = shard.grammar.expand(start - shard_start, stop - shard_start)
            yield [[max(start, shard_start)], [ids.tobytes()]]

    index_df = spark.read.parquet(f"{folder}/index")
    overlapping_df = index_df.filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    repartitioned_df = overlapping_df.repartition(
        get_shuffle_partitions(index_df), "file", "offset"
    )
    return map_partitions(repartitioned_df, decode_partition, "start long, ids binary")


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    """Build the encoder once per worker process so that its tasks share the word cache."""
    return build_library_encoder(definition)


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: WordEncoder,
    eos_token_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    doc_ids = pa.array([], pa.int64())
    sizes = np.zeros(0, np.int64)
    ids = np.zeros(0, np.int32)
    for batch in batches:
        encoded, offsets = encoder.encode(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        sizes = np.append(sizes, np.diff(offsets) + 1)
        ids = np.append(ids, np.insert(encoded, offsets[1:], eos_token_id))
        while len(ids) >= shard_tokens:
            doc_offsets = arrays.counts_to_offsets(sizes)
            doc_count = np.searchsorted(doc_offsets, shard_tokens)
            yield Shard(
                doc_ids[:doc_count],
                sizes[:doc_count],
                Grammar.of(ids[: doc_offsets[doc_count]]),
            )
            doc_ids = doc_ids[doc_count:]
            sizes = sizes[doc_count:]
            ids = ids[doc_offsets[doc_count] :]
    if len(sizes):
        yield Shard(doc_ids, sizes, Grammar.of(ids))


def _load_shards(
    folder: str, index_batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Shard]]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in index_batches):
        with storage.open_file(f"{folder}/{entry['file']}") as file:
            yield entry["start"], Shard.from_bytes(
                file.read_at(entry["length"], entry["offset"])
            )


def _pack(values: np.ndarray) -> bytes:
    """Pack the low 16 bits of each value, followed by one bit plane per higher bit in use."""
    bit_width = max(int(values.max(initial=0)).bit_length(), 16)
    planes = [
        np.packbits((values >> bit & 1).astype(bool)) for bit in range(16, bit_width)
    ]
    return b"".join(
        [_ARRAY_HEADER.pack(len(values), bit_width), values.astype("<u2"), *planes]
    )


def _unpack(stream: io.BytesIO) -> np.ndarray:
    count, bit_width = _ARRAY_HEADER.unpack(stream.read(_ARRAY_HEADER.size))
    values = np.frombuffer(stream.read(2 * count), "<u2", count).astype(np.int32)
    for bit in range(16, bit_width):
        plane = np.frombuffer(stream.read((count + 7) // 8), np.uint8, (count + 7) // 8)
        values |= np.unpackbits(plane, count=count).astype(np.int32) << bit
    return values
