from __future__ import annotations

import gzip
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException

from plateflow.catalog import load_reference_sql
from plateflow.llm import jobs
from plateflow.llm.pages import warc
from tests.llm.support import EDGE_CASE_TEXTS, pages
from tests.support import sort_rows, collect_sorted_rows

# Synthetic records that mimic the output of a third-party WARC writer.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\n"
    b"content-length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 14\r\n\r\n"
    b"\xff\x00\r\n\r\nWARC/1.0\r\n\r\n",
]


def make_paths_df(spark, *paths):
    return spark.createDataFrame(
        [(path and str(path),) for path in paths], "path string"
    )


def assert_matches_sql(spark, data_dir: str, file_pattern: str) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{file_pattern}").create_view("pages")
    expected = connection.sql(load_reference_sql(jobs.archive_pages)).fetchall()
    assert collect_sorted_rows(jobs.archive_pages(spark, data_dir)) == sort_rows(
        expected
    )


def test_job_matches_reference_sql_on_revisits_and_edge_cases(spark, tmp_path):
    embedded_warc = THIRD_PARTY_RECORDS[0].decode() * 3
    contents = [
        *EDGE_CASE_TEXTS,
        None,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        embedded_warc,
        embedded_warc,
        embedded_warc,
    ]
    urls = [
        None,
        "",
        "http://a.example/é b\r\nWARC-Type: fake",
        "https://b.example/?q=1",
    ]
    rows = [(5 - n, urls[n % 4], html) for n, html in enumerate(contents)]
    pages(spark, rows + rows[-2:]).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(spark, str(tmp_path), "pages.parquet/*.parquet")


def test_revisit_references_original_and_null_id_page_is_stored_as_response(spark):
    rows = [(page_id, "http://a.example/", "x" * 100) for page_id in (None, 1, 2)]
    archive_dir = warc.normalise_archives(warc.write_archives(pages(spark, rows)))
    records = warc.read_records(warc.read_index(spark, archive_dir)).collect()
    by_id = {record.headers.get("page-id"): record for record in records}
    assert [len(by_id[key].payload) for key in (None, "1", "2")] == [100, 100, 0]
    assert by_id["2"].headers["warc-refers-to"] == by_id["1"].headers["warc-record-id"]


def test_normalisation_writes_one_gzip_member_per_record_at_indexed_offsets(
    spark, tmp_path
):
    (source := tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    archive_dir = warc.normalise_archives(
        make_paths_df(spark, source, source, None), f"{tmp_path}/new folder"
    )
    (archive,) = (tmp_path / "new folder").glob("*.warc.gz")
    content = archive.read_bytes()
    index = warc.read_index(spark, archive_dir)
    assert gzip.decompress(content) == b"".join(THIRD_PARTY_RECORDS)
    members = [
        content[offset : offset + length]
        for offset, length in collect_sorted_rows(index, "offset", "length")
    ]
    assert [
        zlib.decompress(member, wbits=31) for member in members
    ] == THIRD_PARTY_RECORDS

    (warcinfo,) = warc.read_records(index.filter("record_type = 'warcinfo'")).collect()
    assert (warcinfo.headers["x-note"], warcinfo.payload) == ("one two", b"info")


def test_truncated_archive_raises_and_leaves_no_output(spark, tmp_path, out_dir):
    (source := tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)[:-9])
    )
    with pytest.raises(PythonException, match="cut off"):
        warc.normalise_archives(make_paths_df(spark, source), out_dir)
    assert not list(Path(out_dir).glob("cut*"))


def test_empty_table(spark):
    archive_dir = warc.normalise_archives(warc.write_archives(pages(spark, [])))
    assert warc.read_records(warc.read_index(spark, archive_dir)).isEmpty()


def test_job_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(spark, sample_dir, "pages.parquet")
