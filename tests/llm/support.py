"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "count value sketch node kept spans begin bucket gram words hashes lines point scope group "
    "row file number size digest payload item_id start n_words _metadata row_key listed_doc_id"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words with a skewed frequency distribution."""
    rng = Random(seed)
    parts = []
    starts_sentence = True
    for _ in range(num_words):
        word_rng = Random(int(4000 ** rng.random()))
        word = "".join(word_rng.choices("aeioulnrstdé", k=word_rng.randint(3, 8)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.title() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return `text` with random word substitutions, insertions and deletions."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed = rng.choice([0, 1, 1])
        words[index : index + num_removed] = [f"x{rng.randrange(99)}"] * rng.choice(
            [0, 1, 1]
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\0" * 150,
    "ÀÉ İ ΣΑΣ é     \u0085x 漢字かな 😀👩‍👩‍👧 ﬁ ½ ٣ \x1c it's 'LL",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> </w>",
    "a" * 5_000,
    prose(0, 30_000),
]


def documents(
    spark: SparkSession, texts: list, add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or (doc_id, text[, lang, source])."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    rows = [(*row, "en", "web")[:4] for row in rows]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3),
        "doc_id long, text string, lang string, source string",
    ).withColumn("n_chars", F.length("text").cast("long"))
    return (
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        if add_conflicting_columns
        else df
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        3
    )
    return df.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "text"], F.lit("extra")))


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
