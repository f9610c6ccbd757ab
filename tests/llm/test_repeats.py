from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from plateflow.llm import jobs, repeats
from plateflow.llm.repeats import remove_repeated_passages
from plateflow.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows, settings


def brute_force_repeats(texts: dict[int, str | None], min_length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [
            {"begin": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return rows


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    base = prose(1, 300)
    passage = prose(2, 60).replace("é", "e")
    texts = [
        base,
        base,
        apply_random_edits(base, 6, 1),
        base[:700],
        "ab" * 400,
        "ab" * 50,
        "\0" * 99,
    ]
    texts += [f"<{n}{passage[:n]}{n}>" for n in (98, 99, 100, 101, 102, 180)]
    texts += [passage[200:250], passage[250:300], passage[200:300], *EDGE_CASE_TEXTS]
    expected = brute_force_repeats(dict(enumerate(texts)), 100)
    assert (
        collect_sorted_rows(remove_repeated_passages(documents(spark, texts)))
        == expected
    )
    assert expected[1][3] == b"" and expected[15][2] == []


@pytest.mark.parametrize(
    "length, large_bucket", [(10, 9999), (17, 20), (100, 0), (100, 9999)]
)
def test_repetitive_text_with_and_without_bucket_splitting(
    spark, monkeypatch, length, large_bucket
):
    monkeypatch.setattr(repeats, "LARGE_BUCKET", large_bucket)
    rng = Random(length)
    fragments = [
        "".join(rng.choices("ab\0é", k=rng.randint(1, length))) for _ in range(6)
    ]
    doc_ids = rng.sample(range(-(2**40), 2**40), 80)
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        for doc_id in doc_ids
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = collect_sorted_rows(
            remove_repeated_passages(documents(spark, list(texts.items())), length)
        )
    assert result == brute_force_repeats(texts, length)


def test_offsets_are_not_broadcast_even_for_small_files(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(repeats, "LARGE_BUCKET", 2)
    texts = [prose(4, 80)] * 3 + [apply_random_edits(prose(4, 80), 3, 1)]
    result = remove_repeated_passages(documents(spark, texts))
    assert collect_sorted_rows(stage(result)) == brute_force_repeats(
        dict(enumerate(texts)), 100
    )
    assert set(re.findall(r"(\w+Join) \[doc_id", "".join(written_plans))) == {
        "SortMergeJoin"
    }


def test_null_and_duplicate_ids(spark):
    text = prose(3, 50)
    rows = [(None, text), (4, text), (4, text), (5, None), (5, text)]
    result = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(result) == brute_force_repeats({4: text, 5: text}, 100)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(texts, 100)
    ]
    assert collect_sorted_rows(jobs.repeated_passages(spark, sample_dir)) == expected
