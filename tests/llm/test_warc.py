"""Tests for WARC round trips, indexing and selective reads."""

from __future__ import annotations

import gzip
from hashlib import sha256
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from opsmetrics.llm import queries, warc
from opsmetrics.llm.specs import ARCHIVED_PAGES_SQL
from tests.llm.support import generate_text, query_sample_table, with_clashing_columns
from tests.support import make_df, collect_sorted_rows, sample_folder


def make_pages_df(spark, *rows):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", *rows)
    )


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "a crawl's 100% archive"


def round_trip(spark, folder, *rows):
    return warc.read_records(
        warc.write_archive(make_pages_df(spark, *rows), str(folder)), str(folder)
    )


def make_warc_record(record_type: str, block: bytes, *header_fields: str) -> bytes:
    """Build a synthetic WARC record in the format a crawler would write."""
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *header_fields,
            f"Content-Length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_round_trip_preserves_payload_bytes(spark, folder):
    # The second page is crafted to look like a boundary between two records.
    htmls = [
        "<p>東京 🙂\x00</p>",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "",
        None,
        generate_text(1, 900_000),
    ]
    urls = [
        "http://a.example/ü x",
        "http://b.example/\r\nWARC-Type: revisit",
        "",
        None,
        "http://c.example/?a=b",
    ]
    records_df = round_trip(spark, folder, *zip(range(5), urls, htmls))
    payloads = [(html or "").encode() for html in htmls]
    assert collect_sorted_rows(
        records_df,
        "page_id",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
    ) == [
        (n, "response", payload, len(payload), sha256(payload).hexdigest())
        for n, payload in enumerate(payloads)
    ]
    assert collect_sorted_rows(
        warc.read_index(spark, str(folder)), "page_id", "url"
    ) == list(enumerate(urls))


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_min_id(
    spark, folder
):
    large_payload, small_payload = "é" * 50, "x" * 99
    rows = [(n, "u", large_payload) for n in (7, 3, 3, 9, None)] + [
        (n, "u", small_payload) for n in (1, 2)
    ]
    assert collect_sorted_rows(
        round_trip(spark, folder, *rows),
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
    ) == [
        (None, "revisit", 3, 100),
        (1, "response", None, 99),
        (2, "response", None, 99),
        (3, "response", None, 100),
        (3, "response", None, 100),
        (7, "revisit", 3, 100),
        (9, "revisit", 3, 100),
    ]


def test_index_ranges_cover_gzip_files_and_only_selected_records_are_read(
    spark, folder
):
    rows = [(n, f"http://example.org/{n}", generate_text(n, 30)) for n in range(600)]
    index_df = warc.write_archive(
        make_pages_df(spark, *rows), str(folder), file_bytes=1
    )
    entries = index_df.orderBy("offset").collect()
    files = list((folder / "records").iterdir())
    assert len(files) >= 3
    for file in files:
        content, file_entries = bytearray(file.read_bytes()), [
            entry for entry in entries if entry.file == file.name
        ]
        assert gzip.decompress(content).count(b"WARC/1.1\r\n") == len(file_entries)
        assert [entry.offset + entry.length for entry in file_entries] == [
            *(entry.offset for entry in file_entries[1:]),
            len(content),
        ]
        # Corrupt every record that is not selected.
        for entry in file_entries:
            if entry.page_id % 50:
                content[entry.offset : entry.offset + entry.length] = (
                    b"?" * entry.length
                )
        file.write_bytes(content)

    selected_df = warc.read_records(index_df.filter("page_id % 50 = 0"), str(folder))
    assert collect_sorted_rows(selected_df, "page_id", "url", "payload") == [
        (n, url, html.encode()) for n, url, html in rows[::50]
    ]
    with pytest.raises(PythonException):
        warc.read_records(index_df, str(folder)).collect()


def test_archive_excludes_files_from_failed_task_attempts(spark, folder, monkeypatch):
    def fail_first_attempt(batches, **kwargs):
        yield from warc._write_files(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up fault")

    # Python workers re-import the module, so inside a task `warc._write_files` is still the unpatched writer.
    monkeypatch.setattr(warc, "_write_files", fail_first_attempt)
    records_df = round_trip(spark, folder, (1, "u", "one"), (2, "u", "two"))
    assert collect_sorted_rows(records_df, "page_id", "payload") == [
        (1, b"one"),
        (2, b"two"),
    ]
    indexed_file_count = (
        warc.read_index(spark, str(folder)).select("file").distinct().count()
    )
    assert len(list((folder / "records").iterdir())) == 2 * indexed_file_count


def test_indexes_crawl_in_place_and_reads_records_via_index(spark, folder, tmp_path):
    header_fields = (
        "Content-Type: application/http; msgtype=response",
        "WARC-Target-URI: http://a.example/",
    )
    digest_field = "WARC-Payload-Digest: sha1:MADEUP"
    image = Random(0).randbytes(300_000)
    records = [
        make_warc_record("warcinfo", b"software: none"),
        make_warc_record(
            "response",
            b"HTTP/1.0 200 OK\nServer: \xff\n\n" + image,
            *header_fields,
            digest_field,
        ),
        make_warc_record(
            "revisit",
            b"HTTP/1.0 304 Not Modified\r\nContent-Length: many",
            *header_fields,
            digest_field,
        ),
    ]
    (folder / "day=1").mkdir(parents=True)
    (folder / "day=1" / "first one.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (folder / "empty.warc.gz").touch()
    (folder / "notes.txt").write_text("not an archive")

    index_df = warc.index_crawl(spark, str(folder), str(tmp_path / "indexed"))
    expected = [
        ("response", "http://a.example/", "sha1:MADEUP", None, len(image), image),
        ("revisit", "http://a.example/", "sha1:MADEUP", None, None, None),
        (
            "warcinfo",
            None,
            sha256(b"software: none").hexdigest(),
            None,
            14,
            b"software: none",
        ),
    ]
    index_columns = "record_type", "url", "payload_digest", "page_id"
    assert collect_sorted_rows(index_df, *index_columns) == [
        row[:4] for row in expected
    ]
    assert (
        collect_sorted_rows(
            warc.read_records(index_df, str(tmp_path / "indexed")),
            *index_columns,
            "payload_bytes",
            "payload",
        )
        == expected
    )


def test_rebuilt_index_matches_original_index(spark, folder, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", generate_text(n % 400, 60))
        for n in range(-5, 600)
    ]
    original_index_df = warc.write_archive(
        make_pages_df(spark, *rows), str(folder), file_bytes=1
    )
    rebuilt_index_df = warc.index_crawl(
        spark, str(folder / "records"), str(tmp_path / "indexed")
    )
    assert collect_sorted_rows(
        rebuilt_index_df.withColumn("file", F.substring_index("file", "/", -1))
    ) == collect_sorted_rows(original_index_df)


# Synthetic invalid files: one truncated, one gzipped as a whole instead of per record, and one with no WARC record.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_warc_record("resource", b"x"))[:-3],
        gzip.compress(make_warc_record("resource", b"x") * 2),
        gzip.compress(b"x"),
    ],
    ids=["cut", "whole", "foreign"],
)
def test_rejects_crawl_that_does_not_support_range_reads(spark, tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="web archive"):
        warc.index_crawl(spark, str(tmp_path), str(tmp_path / "indexed"))


def test_coalesces_nearby_byte_ranges():
    assert warc.coalesce_ranges([(31, 5), (0, 10), (15, 10)], max_gap_bytes=5) == [
        [(0, 10), (15, 10)],
        [(31, 5)],
    ]


def test_empty_input_produces_empty_archive(spark, folder):
    assert round_trip(spark, folder).isEmpty()


def test_query_matches_reference_sql(spark):
    assert collect_sorted_rows(
        queries.archived_pages(spark, sample_folder("sf0.01"))
    ) == query_sample_table(ARCHIVED_PAGES_SQL, "pages")
