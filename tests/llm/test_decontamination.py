from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plateflow.llm import jobs
from plateflow.llm.decontamination import (
    align,
    find_benchmark_matches,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = prose(501, 40)


def benchmark(spark, items: list[tuple]):
    rows = [(*item, 7) for item in items]
    return spark.createDataFrame(
        rows, "item_id long, text string, doc_id long"
    ).coalesce(1)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal_score = scores[i - 1, j - 1] + (
                2 if item_word == passage_word else -1
            )
            scores[i, j] = max(
                0, diagonal_score, scores[i - 1, j] - 1, scores[i, j - 1] - 1
            )
    return scores.max()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=30)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_exact_edited_and_partial_copies_without_false_positives(spark):
    words = BENCHMARK_ITEM.split()
    contaminated = [
        BENCHMARK_ITEM,
        " ".join(f"“{word.upper().strip('.,')}”" for word in words),
        apply_random_edits(BENCHMARK_ITEM, 6, seed=1),
        " ".join(
            "other" if index % 5 == 0 else word for index, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
        " ".join(words[5:20]),
    ]
    clean = [" ".join(words[:7]), " ".join(reversed(words)), ""]
    passages = enumerate(contaminated + clean)
    texts = [f"{prose(n, 100)} {passage} {prose(n + 50, 9)}" for n, passage in passages]
    items = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
            (4, "one"),
            (None, BENCHMARK_ITEM),
        ],
    )
    matches = find_benchmark_matches(documents(spark, texts + EDGE_CASE_TEXTS), items)
    expected = [(n, item_id) for n in range(len(contaminated)) for item_id in (None, 1)]
    assert collect_sorted_rows(matches, "doc_id", "item_id") == expected
    exact_matches = collect_sorted_rows(matches.filter("item_id = 1"))[:2]
    assert exact_matches == [(0, 1, 80, 100, 140, 1.0), (1, 1, 80, 100, 140, 1.0)]


def test_detects_frequent_item_and_ignores_shared_template(spark):
    template = "which one of the following statements about the passage above is the correct one"
    items = [(n, f"{template} {prose(600 + n, 25)}") for n in range(30)]
    leaked_text = apply_random_edits(items[0][1], 3, seed=2)
    texts = [f"{prose(n, 20)} {leaked_text}" for n in range(300)] + [
        f"{template} {prose(1, 60)}"
    ]
    matches = find_benchmark_matches(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_rows(matches, "doc_id", "item_id") == [
        (n, 0) for n in range(300)
    ]


def test_detects_passage_shared_by_many_items(spark):
    # The questions, numbered variants and their copies are synthetic test data.
    passage = prose(700, 200)
    prefix = prose(701, 20)
    suffix = prose(702, 19)
    questions = [(n, f"{passage} {prose(710 + n, 15)}") for n in range(17)]
    variants = [(n, f"{prefix} {n} {suffix}") for n in range(100, 117)]
    excerpt = " ".join(variants[3][1].split()[13:28])
    texts = [
        f"{prose(1, 30)} {passage}",
        f"{prefix} 999 {suffix}",
        excerpt,
        prose(2, 300),
    ]
    docs = documents(spark, texts)
    items = benchmark(spark, questions + variants)
    assert collect_sorted_rows(
        find_benchmark_matches(docs, items), "doc_id", "item_id", "score"
    ) == [
        *((0, n, 400) for n, _ in questions),
        *((1, n, 77) for n, _ in variants),
        (2, 103, 30),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items), "doc_id") == [(3,)]


def test_detects_all_copies_meeting_threshold_without_shared_trigrams(spark):
    def generate_words(seed: int, size: int) -> list[str]:
        return [word.strip(".,") for word in prose(seed, size).lower().split()]

    # The items and their deliberately corrupted copies are synthetic test data.
    def make_noisy_copies(words: list[str]) -> list[list[str]]:
        return [
            ["other" if index % 3 == 2 else word for index, word in enumerate(words)],
            ["other" if index % 2 else word for index, word in enumerate(words)],
            [word for index, word in enumerate(words) if index % 3 != 2],
            [token for word in words for token in (word, "other")],
        ]

    standalone = [generate_words(800 + size, size) for size in (9, 15, 26, 47, 49)]
    variants = [
        [*generate_words(801, 20), str(n), *generate_words(802, 19)] for n in range(17)
    ]
    templated = [
        generate_words(803, 30) + generate_words(900 + n, 27) for n in range(17)
    ]
    texts = [
        copy
        for words in (*standalone, variants[0], templated[0][30:])
        for copy in make_noisy_copies(words)
    ]
    items = standalone + variants + templated
    thresholds = [16, 16, 26, 26, 26] + [40] * 17 + [26] * 17
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, words in enumerate(items)
        if (score := reference_alignment_score(words, text)) >= thresholds[item_id]
    ]
    matches = find_benchmark_matches(
        documents(spark, [" ".join(text) for text in texts]),
        benchmark(spark, list(enumerate(map(" ".join, items)))),
    )
    assert (
        expected
        and collect_sorted_rows(matches, "doc_id", "item_id", "score") == expected
    )


def test_reports_first_of_tied_matches_in_long_document(spark):
    text = " ".join([prose(1, 20_000), BENCHMARK_ITEM, prose(2, 5_000), BENCHMARK_ITEM])
    matches = find_benchmark_matches(
        documents(spark, [text]), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert collect_sorted_rows(matches, "first_word", "end_word") == [(20_000, 20_040)]


def test_handles_null_ids_duplicate_ids_and_empty_inputs(spark):
    docs = documents(
        spark,
        [(None, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (2, None)],
    )
    items = benchmark(spark, [(1, BENCHMARK_ITEM)])
    clean_df = drop_contaminated(docs, items)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs.columns,
        [(2,)],
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 4
    assert find_benchmark_matches(documents(spark, []), items).isEmpty()


def test_compares_documents_and_items_with_duplicate_ids_individually(spark):
    clean, second_item = prose(1, 60), prose(502, 40)
    rows = [
        (doc_id, text)
        for doc_id in (None, 1)
        for text in (clean, BENCHMARK_ITEM, BENCHMARK_ITEM, second_item)
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, [(7, BENCHMARK_ITEM), (7, second_item)])
    assert collect_sorted_rows(drop_contaminated(docs, items), "doc_id", "text") == [
        (None, clean),
        (1, clean),
    ]
    assert collect_sorted_rows(
        find_benchmark_matches(docs, items), "doc_id", "item_id"
    ) == [(None, 7), (1, 7)]


def test_contaminated_documents_job_on_sample_data(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    docs = {
        row["doc_id"]: normalize(row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    }
    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_parquet_rows(sample_dir, "benchmark")
    }
    exact_matches = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    actual = set(
        collect_sorted_rows(
            jobs.contaminated_documents(spark, sample_dir), "doc_id", "item_id"
        )
    )
    assert exact_matches and exact_matches <= actual
    for doc_id, item_id in actual - exact_matches:
        assert (
            reference_alignment_score(items[item_id].split(), docs[doc_id].split())
            >= 16
        )
