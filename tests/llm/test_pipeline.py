"""End-to-end tests for the corpus pipeline. The documents and email address are synthetic."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from plateflow.sources.scratch import stage
from tests.llm.support import documents, apply_random_edits, prose, tokenizer_file
from tests.support import sort_rows, collect_sorted_rows

BENCHMARK_ITEM = prose(900, 40)


def write_inputs(spark, data_dir, docs) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = {doc_id: prose(doc_id, 200) for doc_id in range(30)} | {
        30: prose(30, 20_000)
    }
    texts[31] = f"{prose(31, 99)} ann@mail.example {prose(32, 99)}"
    dropped_by_stage = {
        "quality_rules": [
            (40, None),
            (41, ""),
            (4, prose(42, 200).replace(" ", "$$$ ")),
        ],
        "near_duplicates": [
            (50, texts[1]),
            (51, apply_random_edits(texts[2], 2, seed=0)),
            (3, texts[3], None, None),
        ],
        "decontamination": [
            (60, f"{prose(60, 150)} {apply_random_edits(BENCHMARK_ITEM, 3, seed=0)}"),
            (None, f"{prose(61, 150)} {BENCHMARK_ITEM}"),
        ],
    }
    rows = [
        *texts.items(),
        *(row for dropped_rows in dropped_by_stage.values() for row in dropped_rows),
    ]
    docs = documents(spark, rows)
    data_dir = write_inputs(spark, tmp_path, docs)
    input_dtypes = docs.dtypes

    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for stage_name, transform in cleaning_stages:
        docs = stage(transform(spark, docs, data_dir))
        rows = [row for row in rows if row not in dropped_by_stage.get(stage_name, ())]
        assert docs.dtypes == input_dtypes
        assert collect_sorted_rows(docs, "doc_id") == sort_rows(row[:1] for row in rows)

    texts[31] = texts[31].replace("ann@mail.example", "[EMAIL]")
    expected = sorted((row[0], texts[row[0]]) for row in rows)
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]
    assert collect_sorted_rows(encode(spark, docs, data_dir), "doc_id", "ids") == [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in expected
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    tokenizer_file()
    result = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, documents(spark, []))
    )
    assert result.isEmpty() and "ids" in result.columns
