"""Jobs that run each corpus operator on a full table and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.corpus import coalesce_empty, read_corpus_table
from plateflow.llm.decontamination import find_benchmark_matches
from plateflow.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from plateflow.llm.pages import warc
from plateflow.llm.pages.extraction import extract_main_text
from plateflow.llm.pii.candidates import BASE_KINDS
from plateflow.llm.pii.redaction import find_personal_data
from plateflow.llm.quality import evaluate_quality
from plateflow.llm.repeats import remove_repeated_passages
from plateflow.llm.shuffle import write_shuffled_shards
from plateflow.llm.tokens.bpe import BytePairCoding
from plateflow.llm.tokens.digests import with_digests
from plateflow.llm.tokens.store import read_token_documents, write_token_store
from plateflow.sources.scratch import scratch_folder


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document.

    The counts and base_sha256 cover rule-based spans only; `spans` also includes model detections.
    """

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of both outputs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digests = with_digests(BytePairCoding(spark, tokenizer).round_trip("text"))
    return docs.select("doc_id", digests.alias("coded")).select("doc_id", "coded.*")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC files, then read them back and summarize each record."""
    with scratch_folder(spark) as staging_dir:
        archives = warc.write_archives(
            read_corpus_table(spark, data_dir, "pages"), staging_dir
        )
        archive_dir = warc.normalise_archives(archives, out_dir)
    records = warc.read_records(warc.read_index(spark, archive_dir))
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    warc_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, warc_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def store_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to a compressed token store, then read back and summarize each one."""
    path = write_token_store(
        read_corpus_table(spark, data_dir, "documents"), out_dir, tokenizer
    )
    return read_token_documents(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Shuffle all documents into shards of equal row counts and return their shard assignments.

    Shards are balanced by row count rather than by key, so `grown_shard` cannot be precomputed
    and is always null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    text_bytes = coalesce_empty("text").cast("binary")
    return write_shuffled_shards(docs, out_dir, shards, seed, whole_files=True).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and a quality verdict for every document."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report removals per document."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_bytes
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group documents by 5-word shingle similarity and flag the one to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(threshold))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents containing a benchmark item, with each item and its aligned passage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark"))
