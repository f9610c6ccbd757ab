from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plateflow.llm import jobs
from plateflow.llm.tokens import words
from plateflow.llm.tokens.grammar import Grammar
from plateflow.llm.tokens.store import (
    Shard,
    read_token_documents,
    read_token_range,
    write_token_store,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_parquet_rows,
    tokenizer_file,
)
from tests.support import sort_rows, collect_sorted_rows


def expected_stream(rows: list[tuple]) -> list[tuple]:
    """Return each document's doc_id, starting token offset and token IDs packed as bytes."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = sort_rows((doc_id, text or "") for doc_id, text in rows)
    encoded_docs = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (row[0], offset, np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from([0, 1, 2, 70_000])), st.integers(1, 20))
    ),
    st.integers(-3, 200),
    st.integers(0, 200),
)
def test_serialised_grammar_round_trips_any_token_range(segments, start, count):
    ids = [
        token_id
        for segment, repetitions in segments
        for token_id in segment * repetitions
    ]
    shard = Shard(
        pa.array([7]), np.array([len(ids)]), Grammar.of(np.array(ids, np.int32))
    )
    grammar = Shard.from_bytes(shard.to_bytes()).grammar
    assert grammar.expand(0, len(ids)).tolist() == ids
    stop = max(start, 0) + count
    assert grammar.expand(start, stop).tolist() == ids[max(start, 0) : stop]


def test_repeated_sequences_compress_to_nested_rules_with_lengths():
    grammar = Grammar.of(np.tile(np.arange(3_000), 16))
    assert len(grammar.sequence) < 40 and grammar.lengths.max() >= 3_000
    assert len(Grammar.of(np.zeros(100_000, int)).sequence) < 25


def test_more_frequent_overlapping_pair_is_replaced_first():
    ids = [token_id for n in range(10, 15) for token_id in (1, 2, 3, n, 2, 3, n + 10)]
    grammar = Grammar.of(np.array(ids))
    assert list(zip(grammar.left, grammar.right)) == [(2, 3), (1, grammar.first_rule)]


def test_round_trips_ids_too_large_to_bit_pack_with_position():
    ids = np.random.default_rng(0).choice([1, 2, 3, 1 << 24], 70_000)
    assert (Grammar.of(ids).expand(0, len(ids)) == ids).all()


def test_word_cache_eviction_bounds_memory_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(words, "_REMEMBERED_WORDS", 100)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = words.build_library_encoder(tokenizer.to_str())
    for seed in range(20):
        text = f"{prose(seed, 80)} {'字' * (50 + seed)}"
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
        assert len(encoder._known) < 200 and max(map(len, encoder._known)) < 50


def test_edge_case_rows_round_trip_and_range_reads_span_shards(spark, tmp_path):
    rows = [(-n, prose(n, 60)) for n in range(1, 40)] + list(enumerate(EDGE_CASE_TEXTS))
    rows += [
        (None, "b"),
        (None, "a"),
        (2**40, "same"),
        (2**40, "same"),
        (2**40, "other"),
    ]
    store_dir = str(tmp_path / "token store")
    write_token_store(
        documents(spark, rows), store_dir, tokenizer_file(), shard_tokens=500
    )
    expected = expected_stream(rows)
    assert collect_sorted_rows(read_token_documents(spark, store_dir)) == expected

    chunks = collect_sorted_rows(read_token_range(spark, store_dir, 333, 4_000))
    stream = b"".join(ids for *_, ids in expected)
    assert len(chunks) > 3 and chunks[0][0] == 333
    assert b"".join(ids for _, ids in chunks) == stream[4 * 333 : 4 * 4_000]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), store_dir, tokenizer_file())


def test_empty_table(spark):
    store_dir = write_token_store(documents(spark, []), tokenizer_path=tokenizer_file())
    assert read_token_documents(spark, store_dir).isEmpty()


def test_job_compresses_sample_data_below_two_bytes_per_token(
    spark, sample_dir, out_dir
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    expected = [
        (*row, len(ids) // 4, zlib.crc32(ids)) for *row, ids in expected_stream(rows)
    ]
    assert (
        collect_sorted_rows(jobs.store_tokens(spark, sample_dir, out_dir)) == expected
    )
    stored_bytes = sum(file.stat().st_size for file in Path(out_dir).glob("*.rpg"))
    assert stored_bytes < 1.6 * sum(row[2] for row in expected)
