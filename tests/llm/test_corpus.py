from __future__ import annotations

from plateflow.llm.corpus import split_by_id_uniqueness, deduplicate_texts_by_id
from tests.llm.support import documents
from tests.support import collect_sorted_rows

ROWS = [(None, "a"), (1, "b"), (2, None), (2, "c"), (2, "d"), (3, None)]


def test_splits_unique_ids_from_null_and_duplicate_ids(spark):
    unique_df, ambiguous_df = split_by_id_uniqueness(documents(spark, ROWS))
    assert collect_sorted_rows(unique_df, "doc_id") == [(1,), (3,)]
    assert collect_sorted_rows(ambiguous_df, "doc_id") == [(None,), (2,), (2,), (2,)]


def test_deduplication_keeps_max_text_per_id(spark):
    assert collect_sorted_rows(deduplicate_texts_by_id(documents(spark, ROWS))) == [
        (1, "b"),
        (2, "d"),
        (3, ""),
    ]


def test_deduplication_avoids_shuffle_when_ids_are_unique(spark, capsys):
    deduplicate_texts_by_id(documents(spark, ["a", "b"])).explain()
    assert "Exchange" not in capsys.readouterr().out
