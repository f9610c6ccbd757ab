from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from plateflow.llm import jobs, near_duplicates
from plateflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    read_parquet_rows,
)
from tests.support import collect_column_by_key, sort_rows, collect_sorted_rows


def brute_force_near_duplicates(
    texts: dict[int, str | None], percent: int
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            b" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingles = {doc_id: build_shingles(text) for doc_id, text in sorted(texts.items())}
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([components[left], components[right]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.mark.parametrize("percent", [60, 85])
def test_matches_brute_force_on_clusters_chains_boilerplate_and_edge_cases(
    spark, percent
):
    rng, boilerplate = Random(percent), prose(9, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "ONE",
        "É a",
        "é a",
        "a  B\tc",
        "A b c",
        "a b c d",
    ]
    for seed, (num_words, num_copies) in enumerate(
        [(12, 8), (60, 3), (150, 120), (900, 25)], 1
    ):
        texts += [
            apply_random_edits(prose(seed, num_words), rng.randint(0, 7), n)
            for n in range(num_copies)
        ]
    texts += [numbered_words(step * 6, step * 6 + 100) for step in range(30)]
    texts += [f"{boilerplate} {prose(100 + n, n)}" for n in range(40)]
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(percent / 100)
    )
    assert collect_sorted_rows(groups) == brute_force_near_duplicates(
        dict(enumerate(texts)), percent
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [numbered_words(0, 1004), numbered_words(0, 854)]
    texts += [numbered_words(0, 1004, "v"), numbered_words(0, 853, "v")]
    groups = near_duplicate_groups(documents(spark, texts), SimilarityConfig(0.85))
    assert collect_column_by_key(groups, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rng, texts = Random(0), []
    for doc_id in range(1200):
        words = numbered_words(0, 150).split()
        for position in rng.sample(range(150), doc_id % 6):
            words[position] = f"edit{doc_id}"
        texts.append(" ".join(words))
    groups = near_duplicate_groups(documents(spark, texts), SimilarityConfig(0.85))
    assert collect_sorted_rows(groups) == brute_force_near_duplicates(
        dict(enumerate(texts)), 85
    )
    assert sum(pair_counts) < 3 * len(texts)


def test_deduplication_keeps_all_columns_and_one_row_per_group(spark):
    text = prose(1, 40)
    docs = documents(
        spark, [(None, text), (2, text), (2, text), (3, text), (4, None), (5, None)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [(2,), (4,), (5,)]


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    a, b, c, d, e = (prose(seed, 200) for seed in range(5))
    originals = [
        (None, a, "en"),
        (1, b, "de"),
        (1, c, "en"),
        (2, d, "en"),
        (9, e, "en"),
    ]
    duplicates = [
        (None, a, "fr"),
        (1, b, "en"),
        (5, f"{c} x", "en"),
        (9, f"{d} x", "en"),
    ]
    duplicates += [(None, f"{e} x", "en")]
    docs = documents(spark, duplicates + originals).withColumn(
        "tags", F.create_map(F.lit(1), "lang")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "lang") == sort_rows(
        originals
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    assert collect_sorted_rows(
        jobs.near_duplicates(spark, sample_dir)
    ) == brute_force_near_duplicates(texts, 85)
