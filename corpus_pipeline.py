"""Corpus pipeline that filters, deduplicates, decontaminates, redacts and tokenizes documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results
are written as Parquet under `spark.checkpoint.dir` and read back, so losing an executor only reruns
its active tasks. Every stage except the last preserves its input columns, including extra ones.
Empty input produces empty output. Rows with a null or duplicate doc_id are evaluated individually
like any other row, and duplicate rows are reduced to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.corpus import read_corpus_table
from plateflow.llm.decontamination import drop_contaminated
from plateflow.llm.near_duplicates import drop_near_duplicates
from plateflow.llm.pii.redaction import redact_personal_data
from plateflow.llm.quality import drop_low_quality
from plateflow.llm.tokens.bpe import BytePairCoding
from plateflow.llm.tokens.digests import with_digests
from plateflow.sources.scratch import stage, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers per language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute n_chars. Null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, token `ids`, token count and round-trip digests."""
    encoded = with_digests(BytePairCoding(spark).round_trip("text"), keep_ids=True)
    return docs.select("doc_id", encoded.alias("coded")).select("doc_id", "coded.*")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("byte_pair_coding", encode),
]


@staged
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in upstream_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)
