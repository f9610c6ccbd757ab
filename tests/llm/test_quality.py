from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np

from plateflow.llm import jobs
from plateflow.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from plateflow.llm.robust_covariance import robust_estimates
from plateflow.sources.scratch import stage
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_parquet_rows
from tests.support import collect_column_by_key, sort_rows, collect_sorted_rows


def reference_quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "\n", " \r\n", "<é>|", "A "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(150)]
    phrase = " ".join(f"w{n}" for n in range(9))
    texts += [f"{phrase} {prose(1, num_words)} {phrase}" for num_words in (41, 42)] + [
        "a " * 8,
        "a " * 9,
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + texts),
        *[(None, prose(5, 90), None, None)] * 2,
    ]
    result = evaluate_quality(documents(spark, rows))
    expected = sort_rows((row[0], *reference_quality_counts(row[1])) for row in rows)
    assert (
        collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    )
    assert result.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_robust_estimates_tolerate_25_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    inliers = rng.multivariate_normal([10, -20], covariance, 3_000)
    outliers = rng.normal([70, -80], 3, (1_000, 2))
    rows = [("mixed", point) for point in np.vstack([inliers, outliers]).tolist()]
    rows += [("constant", [5.0, 5.0])] * 50
    points = stage(
        spark.createDataFrame(rows, "scope string, point array<double>").coalesce(2)
    )
    constant_estimate, (_, centre, precision) = collect_sorted_rows(
        robust_estimates(points, 2, support=0.7)
    )
    assert constant_estimate == ("constant", [5, 5], [1, 0, 0, 1])
    assert np.abs(np.array(centre) - [10, -20]).max() < 2
    assert (
        np.abs(np.linalg.inv(np.reshape(precision, (2, 2))) / covariance - 1).max()
        < 0.15
    )


def test_outliers_are_detected_per_source(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed, 150).replace(" ", " | ")

    # Synthetic texts, deliberately corrupted.
    corrupted = [
        make_table_text(1),
        prose(2, 150).upper(),
        prose(3, 150).replace(" ", "### "),
    ] * 6
    rows = [(n, prose(n, 30 + 3 * n), "en", "news") for n in range(120)]
    rows += [(200 + n, make_table_text(n), "en", "tables") for n in range(110)]
    rows += [(400, prose(400, 80), "en", None), (401, prose(401, 80), "en", "news")]
    rows += [(402 + n, prose(n, 99), "en", "blogs") for n in range(300)]
    expected_ids = [(row[0],) for row in rows]
    rows += [(900 + n, text, "en", "news") for n, text in enumerate(corrupted)]
    rows += [
        (990, corrupted[1], "en", "tiny"),
        (991, corrupted[2], None, "tiny"),
        (992, None, "en", "news"),
    ]
    docs = documents(spark, rows)
    filtered = drop_low_quality(docs)
    assert (filtered.columns, collect_sorted_rows(filtered, "doc_id")) == (
        docs.columns,
        expected_ids,
    )


def test_outlier_duplicated_in_a_third_of_rows_is_still_rejected(spark):
    # A synthetic text, deliberately corrupted.
    texts = [prose(n, 120) for n in range(100)] + [
        prose(0, 120).replace(" ", "$$$ ")
    ] * 50
    kept_by_id = collect_column_by_key(
        evaluate_quality(documents(spark, texts)), "doc_id", "kept"
    )
    assert list(kept_by_id.values()) == [True] * 100 + [False] * 50


def test_rows_with_null_or_duplicate_ids_are_evaluated_separately(spark):
    valid_rows = [(n, prose(n, 150)) for n in range(20)] + [(None, prose(20, 150))] * 2
    short_rows = [(None, "too short"), (None, None), (3, "too short")]
    filtered = drop_low_quality(documents(spark, valid_rows + short_rows))
    assert collect_sorted_rows(filtered, "doc_id", "text") == sort_rows(valid_rows)


def test_empty_and_null_only_tables(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, [None])), "kept", "distance"
    ) == [(False, None)]


def test_job_matches_labels_without_python_udfs(spark, sample_dir, written_plans):
    report = jobs.quality_report(spark, sample_dir)
    docs = read_parquet_rows(sample_dir, "documents")
    expected = sorted(
        (row["doc_id"], *reference_quality_counts(row["text"])) for row in docs
    )
    assert (
        collect_sorted_rows(report, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    )

    kept_by_id = collect_column_by_key(
        report.where("NOT base_failed"), "doc_id", "kept"
    )
    labels = [
        row
        for row in read_parquet_rows(sample_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    pass_rates = [
        np.mean([kept_by_id[r["doc_id"]] for r in labels if r["quality"] == q])
        for q in (0, 1)
    ]
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.98
    assert not re.search("Python|Pandas|Arrow|RDD", "".join(written_plans))
