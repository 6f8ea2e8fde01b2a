"""Reading and writing indexed web archives (WARC 1.1).

Writing an archive produces an index of each record's file, offset, length, URL and payload digest. Reading takes any
subset of index rows, sorts it by offset, and coalesces nearby records into a single byte-range read. Each record is a
separate gzip member, so the files are also compatible with sequential ``.warc.gz`` readers.
Existing crawl files are indexed in place in a single pass, and then read the same way.

The index is the source of truth for an archive's contents. Each task attempt writes uniquely named files, and Spark
commits index rows only for successful attempts, so a lost executor leaves at worst an orphaned file.
Tasks access files through Arrow, which supports mounted directories, HDFS and the common object stores.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.corpus import get_shuffle_partitions, text_bytes, with_group_minimum
from opsmetrics.llm.tasks import Columns, map_groups, map_partitions
from opsmetrics.llm.warc_records import format_record, iter_gzip_members, parse_record
from opsmetrics.sources.files import HadoopFileSystem

INDEX_SCHEMA = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,"
    " payload binary"
)
# One task reads all records that start within a split of this size, which also bounds the size of a single read.
SPLIT_BYTES = 4 * 1024 * 1024
PAGE_BATCH_SIZE = 256
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive, and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id is written as the
    ``response`` and the rest as ``revisit`` records. Files roll over at about ``file_bytes``. ``captured_at`` sets the
    record timestamp and defaults to now.

    Null HTML becomes an empty payload, and long pages are not truncated. In the record, a null URL becomes
    ``about:blank`` and whitespace and control characters are percent-encoded; the index keeps the original URL. A page
    with a null id becomes a revisit of an identical page that has an id. Duplicate rows are all written, with the same
    record type. Empty input produces an empty index, and extra columns are ignored.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_bytes("html").alias("payload"),
    ).withColumns(
        {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.length("payload")}
    )
    is_revisit = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col(
        "page_id"
    ).eqNullSafe(F.col("first_id"))
    records = with_group_minimum(
        payloads, "payload_digest", "page_id", "first_id"
    ).withColumns(
        {
            "refers_to": F.when(is_revisit, F.col("first_id")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_files,
        folder=HadoopFileSystem(spark).qualified(folder),
        file_bytes=file_bytes,
        date=date,
    )
    map_partitions(records, write_fn, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def index_crawl(spark: SparkSession, crawl_folder: str, folder: str) -> DataFrame:
    """Recursively index the ``.warc.gz`` files in ``crawl_folder`` as a new archive in ``folder``, and return the index.

    Source files are not copied or modified; ``file`` holds their full URI. All record types are indexed, with nulls for
    missing fields such as the page id. Each file is streamed by a single task, one record at a time. A file that is
    truncated, or gzipped as a whole rather than per record, fails the job. With no files or records, the index is empty.
    """
    files = spark.read.load(
        crawl_folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    map_partitions(files.select("path"), _index_files, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archive in ``folder``. Filter or join it to select records."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    selection: DataFrame, folder: str, max_gap_bytes: int = 64 * 1024
) -> DataFrame:
    """Read the records referenced by ``selection``, a subset of the archive's index.

    Records at most ``max_gap_bytes`` apart are fetched in one read. A revisit has a null ``payload``, the size and
    digest of the full payload, and the response's page id in ``refers_to``. A corrupt record fails the job.
    """
    splits = selection.select(
        "file",
        "offset",
        "length",
        F.floor(F.col("offset") / SPLIT_BYTES).alias("stretch"),
    )
    read_fn = partial(
        _read_split,
        folder=HadoopFileSystem(selection.sparkSession).qualified(folder),
        max_gap_bytes=max_gap_bytes,
    )
    # Repartition explicitly: index rows are far smaller than their records, so AQE would coalesce to too few tasks.
    repartitioned = splits.repartition(
        get_shuffle_partitions(selection), "file", "stretch"
    )
    return map_groups(repartitioned, ["file", "stretch"], read_fn, RECORD_SCHEMA)


def coalesce_ranges(
    ranges: list[tuple[int, int]], max_gap_bytes: int
) -> list[list[tuple[int, int]]]:
    """Sort (offset, length) ranges and group those at most ``max_gap_bytes`` apart into a single read."""
    range_groups: list[list[tuple[int, int]]] = []
    for offset, length in sorted(ranges):
        if not range_groups or offset > sum(range_groups[-1][-1]) + max_gap_bytes:
            range_groups.append([])
        range_groups[-1].append((offset, length))
    return range_groups


def _locate(location: str) -> tuple[FileSystem, str]:
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[Columns]:
    fs, path = _locate(f"{folder}/records")
    page_batches = (
        batch.slice(start, PAGE_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), PAGE_BATCH_SIZE)
    )
    for first_batch in page_batches:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as file:
            for pages in chain([first_batch], page_batches):
                entries = []
                for page in pages.to_pylist():
                    record_type = "response" if page["refers_to"] is None else "revisit"
                    member = gzip.compress(
                        format_record(page, record_type, date), compresslevel=1, mtime=0
                    )
                    record_location = filename, file.tell(), len(member)
                    entries.append(
                        (
                            page["page_id"],
                            page["url"],
                            record_type,
                            page["payload_digest"],
                            *record_location,
                        )
                    )
                    file.write(member)
                yield map(list, zip(*entries))
                if file.tell() >= file_bytes:
                    break


def _index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    entry_iter = (
        entry
        for batch in batches
        for path in batch["path"].to_pylist()
        for entry in _iter_index_entries(path)
    )
    while entries := list(islice(entry_iter, PAGE_BATCH_SIZE)):
        yield map(list, zip(*entries))


def _iter_index_entries(location: str) -> Iterator[tuple]:
    fs, path = _locate(location)
    with fs.open_input_stream(path, compression=None, buffer_size=SPLIT_BYTES) as file:
        for offset, length, content in iter_gzip_members(file):
            record = parse_record(content)
            yield record.page_id, record.url, record.record_type, record.payload_digest, location, offset, length


def _read_split(
    entries: pa.Table, folder: str, max_gap_bytes: int
) -> Iterator[Columns]:
    filename = entries["file"][0].as_py()
    fs, path = _locate(filename if "/" in filename else f"{folder}/records/{filename}")
    ranges = list(zip(entries["offset"].to_pylist(), entries["length"].to_pylist()))
    with fs.open_input_file(path) as file:
        for range_group in coalesce_ranges(ranges, max_gap_bytes):
            start, end = range_group[0][0], sum(range_group[-1])
            buffer = file.read_at(end - start, start)
            members = (
                buffer[offset - start : offset - start + length]
                for offset, length in range_group
            )
            yield map(
                list,
                zip(*(parse_record(gzip.decompress(member)) for member in members)),
            )
