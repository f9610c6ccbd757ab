from __future__ import annotations

import re
import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateflow.llm import jobs
from plateflow.llm.shuffle import (
    build_communication_matrix,
    sample_hypergeometric,
    permute_index,
    write_shuffled_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_parquet_rows
from tests.support import collect_sorted_rows, settings


def assert_shards_balanced_and_contiguous(
    result, num_rows: int, num_shards: int
) -> None:
    sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert collect_sorted_rows(result, "shard", "slot") == expected


def chi_squared(observed: Counter, expected: dict) -> float:
    assert set(observed) <= set(expected)
    return sum((observed[key] - count) ** 2 / count for key, count in expected.items())


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(*params: int, num_samples: int) -> list[int]:
        sample_col = sample_hypergeometric(
            *(F.lit(count).cast("long") for count in params), F.col("id")
        )
        return [
            count for (count,) in spark.range(num_samples).select(sample_col).collect()
        ]

    expected_counts = {
        n: 20_000 * comb(7, n) * comb(5, 8 - n) / comb(12, 8) for n in range(3, 8)
    }
    assert (
        chi_squared(Counter(draw_samples(7, 5, 8, num_samples=20_000)), expected_counts)
        < 20
    )
    large_population_samples = np.array(
        draw_samples(10**10, 3 * 10**10, 4_000, num_samples=1_000)
    )
    assert (
        abs(large_population_samples.mean() - 1_000) < 4
        and abs(large_population_samples.var() / 750 - 1) < 0.2
    )


def test_permutations_are_uniformly_distributed(spark):
    index_cols = [
        permute_index(F.lit(n), F.lit(4), F.col("id")).alias(f"n{n}") for n in range(4)
    ]
    observed = Counter(collect_sorted_rows(spark.range(4_800).select(*index_cols)))
    assert len(observed) == 24 and all(
        sorted(permutation) == [0, 1, 2, 3] for permutation in observed
    )
    assert chi_squared(observed, dict.fromkeys(observed, 200)) < 55


def test_communication_matrix_has_exact_row_and_column_sums(spark):
    blocks = [(f"file{n:03d}", 1 + n % 7) for n in range(69)] + [("hot", 727)]
    blocks_df = spark.createDataFrame(blocks, "file string, size long").coalesce(1)
    matrix = collect_sorted_rows(
        build_communication_matrix(blocks_df, [334, 333, 333], 1),
        "block",
        "sends",
        "earlier",
    )
    block_ids, send_counts, offsets = map(np.array, zip(*matrix))
    assert block_ids.tolist() == list(range(70))
    assert send_counts.sum(axis=1).tolist() == [size for _, size in blocks]
    assert (
        send_counts.sum(axis=0).tolist() == [334, 333, 333] and send_counts.min() >= 0
    )
    assert (offsets == send_counts.cumsum(axis=0) - send_counts).all()


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_edge_case_rows_are_written_exactly_once(spark, shards):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (None, None, None, None), (3, "one"), (3, "one")]
    )
    result = write_shuffled_shards(
        docs.withColumn("shard", F.lit("old")), shards=shards
    )
    assert_shards_balanced_and_contiguous(result, docs.count(), shards)
    assert collect_sorted_rows(result.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )


def test_shuffle_randomises_order_and_is_deterministic_given_files_and_seed(
    spark, tmp_path
):
    spark.range(0, 4_000, 1, 5).write.parquet(source := str(tmp_path / "rows"))
    df = spark.read.parquet(source)
    baseline = collect_sorted_rows(
        write_shuffled_shards(df, shards=4, whole_files=True)
    )
    assert np.abs(np.corrcoef(np.array(baseline).T) - np.eye(3)).max() < 0.06
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(write_shuffled_shards(df, shards=4, whole_files=True))
            == baseline
        )
    assert (
        collect_sorted_rows(
            write_shuffled_shards(df, shards=4, seed=1, whole_files=True)
        )
        != baseline
    )
    with pytest.raises(ValueError, match="whole Parquet files"):
        write_shuffled_shards(df.where("id % 2 = 1"), whole_files=True)


def test_empty_table(spark):
    assert write_shuffled_shards(documents(spark, [])).isEmpty()


def test_job_shards_sample_data_without_python_udfs(spark, sample_dir, written_plans):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(sample_dir, "documents")
    }
    result = jobs.shard_documents(spark, sample_dir)
    assert_shards_balanced_and_contiguous(result, len(texts), 16)
    assert collect_sorted_rows(result.drop("shard", "slot")) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert not re.search("Python|Pandas|Arrow|RDD", "".join(written_plans))
