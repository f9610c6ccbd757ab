from __future__ import annotations

import json
import struct
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from plateflow.llm import jobs
from plateflow.llm.tokens.bpe import BytePairCoding, PrefixEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    tokenizer_file,
)
from tests.support import sort_rows, collect_sorted_rows


def random_texts(count: int) -> list[str]:
    rng = Random(0)
    fragments = [*" \n\t  　\u0085'sStΣİß1٣.!̧́한😀", "  ", "the", "ing", "'ll"]
    fragments += [chr(rng.randrange(0xD800)) for _ in range(30)] + [
        "<|endoftext|>",
        "\r\n",
    ]
    fragments += [*"é×Ñ,-#(", "'re"]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    reference = Tokenizer.from_file(tokenizer_file(name))
    bpe = BytePairCoding(spark, tokenizer_file(name))
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *random_texts(2_000), (None, "x"), (None, "x")]
    )
    result_df = docs.withColumn("ids", bpe.encode("text")).withColumn(
        "back", bpe.decode("ids")
    )
    rows = result_df.select("text", "ids", "back").collect()
    assert len(rows) == docs.count()
    for text, ids, decoded in rows:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids, repr(
            text
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe_for_random_merges(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    all_tokens = sorted({*pre_tokenizers.ByteLevel.alphabet(), *tokens})
    vocabulary = {token: token_id for token_id, token in enumerate(all_tokens)}
    encoder = PrefixEncoder({"vocab": vocabulary, "merges": merges})
    reference = models.BPE(vocabulary, merges)
    for word in map("".join, product("ab", repeat=9)):
        assert encoder.encode(word) == [token.id for token in reference.tokenize(word)]


def test_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    bpe = BytePairCoding(spark, tokenizer_file())
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 2],)], "ids array<int>"
    )
    assert collect_sorted_rows(ids_df.coalesce(1).select(bpe.decode("ids"))) == [
        ("",),
        ("",),
        ("! #",),
    ]
    assert documents(spark, []).select(bpe.round_trip("text")).collect() == []


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    with open(tokenizer_file(), encoding="utf-8") as file:
        spec = json.load(file)
    (path := tmp_path / "other.json").write_text(
        json.dumps(spec | {"decoder": {"type": "Fuse"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        BytePairCoding(spark, str(path))


def test_token_digests_job_on_sample_data(spark, sample_dir):
    reference = Tokenizer.from_file(tokenizer_file())
    expected = []
    for row in read_parquet_rows(sample_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (row["doc_id"], len(ids), *(sha256(p).hexdigest() for p in payloads))
        )
    assert collect_sorted_rows(jobs.token_digests(spark, sample_dir)) == sort_rows(
        expected
    )
