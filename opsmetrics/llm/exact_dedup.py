"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame operations only.

A text's *key* is its hash. The *directory* maps the leading ``depth`` bits of a key to a *bucket*, which is a
range of keys. While any bucket exceeds its capacity, the directory doubles and only the overfull buckets split on
their next bit. Each bucket is then processed by one task, which resolves hash collisions by chaining and compares
texts byte for byte, so equality never depends on the hash alone.

Splitting cannot separate duplicates, as they share a key. A bucket skewed by duplicates is salted into overflow
*pages* that are processed independently, then one representative per page and distinct text is compared in a second
pass. All other texts are shuffled only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.llm.corpus import doc_id, get_shuffle_partitions, text_bytes
from opsmetrics.operators.joins import broadcast_if_few_rows
from opsmetrics.operators.ordered import top_k
from opsmetrics.session import snapshot

MIN_BUCKET_BYTES = 32 * 1024
MAX_BUCKET_BYTES = 64 * 1024 * 1024
BUCKETS_PER_TASK = 4
MAX_DEPTH = 30
# Per-entry overhead in bytes, excluding the text.
ENTRY_BYTES = 64
# A bucket fits at least this many keys regardless of text size, so one huge text cannot force the directory to grow.
MIN_BUCKET_KEYS = 8


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index backed by two Parquet tables on shared storage.

    Attributes:
        depth: the global depth, or number of leading key bits that select a directory slot.
        directory: one row per ``slot``, with its ``bucket`` (the first key of its range), ``local_depth`` and number
            of ``pages``.
        entries: one row per document, with its ``bucket``, ``page``, ``key`` and ``link`` (its position in the key's
            collision chain). Within a page, ``copies`` counts the documents with the same text, ``head_id`` is their
            largest id and ``is_head`` flags that row. Only head rows in multi-page buckets retain their ``content``.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int | None = None, key_bits: int = 62
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts of any length are compared byte for byte, with null treated as empty. Exactly one row per distinct text is
    marked ``kept``: the one with the largest id (nulls last). Identical rows are each counted, but at most one is
    kept. Empty input produces no rows, and other columns are ignored.
    """
    resolved = _resolve_duplicates(build_index(docs, bucket_bytes, key_bits))
    return resolved.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int | None = None, key_bits: int = 62
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all of their columns.

    Full rows are shuffled and deduplicated within their pages, which avoids a second join to fetch the text.
    """

    def deduplicate(df: DataFrame, *group_cols: str) -> DataFrame:
        contents = df.withColumn("content", text_bytes("document.text"))
        return top_k(
            contents, [*group_cols, "key", "content"], [F.desc("doc_id")], 1, "place"
        ).drop("content", "place")

    _, _, partitioned = _partition_by_page(docs, bucket_bytes, key_bits)
    single_page = deduplicate(partitioned.filter(F.col("pages") == 1), "bucket", "page")
    multi_page = deduplicate(
        deduplicate(partitioned.filter(F.col("pages") > 1), "bucket", "page")
    )
    return single_page.unionByName(multi_page).select("document.*")


def build_index(
    docs: DataFrame, bucket_bytes: int | None = None, key_bits: int = 62
) -> HashIndex:
    """Build a hash index over all documents.

    ``bucket_bytes`` is a bucket's capacity for distinct texts; the default gives each shuffle partition a few buckets.
    Fewer ``key_bits`` produce longer collision chains. Neither setting affects which texts count as duplicates.
    """
    depth, directory, partitioned = _partition_by_page(
        docs.select("doc_id", "text"), bucket_bytes, key_bits
    )
    contents = partitioned.withColumn("content", text_bytes("document.text")).drop(
        "document"
    )
    return HashIndex(depth, directory, snapshot(_build_collision_chains(contents)))


def _partition_by_page(
    docs: DataFrame, bucket_bytes: int | None, key_bits: int
) -> tuple[int, DataFrame, DataFrame]:
    """Return the global depth, the directory, and the rows as ``document`` structs partitioned by bucket and page."""
    key = F.shiftrightunsigned(F.xxhash64(text_bytes()), 64 - key_bits)
    keyed = docs.select(doc_id(), key.alias("key"), F.struct("*").alias("document"))
    size = F.length(text_bytes("document.text")).cast("long") + ENTRY_BYTES
    key_sizes = snapshot(
        keyed.groupBy("key").agg(
            F.max(size).alias("bytes"), F.sum(size).alias("bytes_with_copies")
        )
    )
    distinct_bytes, total_bytes = (
        n or 0
        for n in key_sizes.agg(F.sum("bytes"), F.sum("bytes_with_copies")).first()
    )
    target_bucket_bytes = distinct_bytes // (
        BUCKETS_PER_TASK * get_shuffle_partitions(docs)
    )
    capacity = bucket_bytes or min(
        max(target_bucket_bytes, MIN_BUCKET_BYTES), MAX_BUCKET_BYTES
    )

    depth, directory = _grow_directory(
        key_sizes, key_bits, capacity, fewest_buckets=distinct_bytes // capacity
    )
    num_partitions = max(
        get_shuffle_partitions(docs),
        total_bytes // (BUCKETS_PER_TASK * MAX_BUCKET_BYTES),
    )
    partitioned = (
        keyed.withColumn("slot", F.shiftright("key", key_bits - depth))
        .join(broadcast_if_few_rows(directory, 2**depth), "slot")
        .withColumn(
            "page", F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.col("pages"))
        )
        .repartition(num_partitions, "bucket", "page")
    )
    return depth, directory, partitioned


def _grow_directory(
    key_sizes: DataFrame, key_bits: int, capacity: int, fewest_buckets: int
) -> tuple[int, DataFrame]:
    """Size the directory from ``fewest_buckets``, then double it until no bucket is overfull, up to the depth limit."""

    def build_buckets(depth: int) -> DataFrame:
        return key_sizes.groupBy(
            F.shiftright("key", key_bits - depth).alias("prefix")
        ).agg(
            F.lit(depth).alias("local_depth"),
            (
                F.sum(F.least("bytes", F.lit(capacity // MIN_BUCKET_KEYS))) > capacity
            ).alias("overfull"),
            F.ceil(F.sum("bytes_with_copies") / (2 * capacity)).alias("pages"),
        )

    def pad_prefix(prefix: Column, bits: int) -> Column:
        return F.call_function("shiftleft", prefix, bits - F.col("local_depth"))

    max_depth = min(key_bits, MAX_DEPTH)
    depth = min(max(fewest_buckets.bit_length() - 1, 0), max_depth)
    buckets = snapshot(build_buckets(depth))
    while depth < max_depth and not (overfull := buckets.filter("overfull")).isEmpty():
        depth += 1
        parents = overfull.select(F.col("prefix").alias("parent"))
        children = build_buckets(depth).join(
            parents, F.shiftright("prefix", 1) == F.col("parent"), "left_semi"
        )
        buckets = snapshot(buckets.filter(~F.col("overfull")).unionByName(children))
    prefix = F.col("prefix")
    slots = F.sequence(pad_prefix(prefix, depth), pad_prefix(prefix + 1, depth) - 1)
    first_key = pad_prefix(prefix, key_bits)
    return depth, buckets.select(
        F.explode(slots).alias("slot"),
        first_key.alias("bucket"),
        "local_depth",
        "pages",
    )


def _build_collision_chains(partitioned: DataFrame) -> DataFrame:
    """Build collision chains by sorting each page by key and content, then ranking the distinct texts of each key."""
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("content")
    text_window = Window.partitionBy("bucket", "page", "key", "content").orderBy(
        F.desc("doc_id")
    )
    unbounded_text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.sortWithinPartitions(
        "bucket", "page", "key", "content", F.desc("doc_id")
    ).withColumns(
        {
            "link": F.dense_rank().over(key_window),
            "is_head": F.row_number().over(text_window) == 1,
            "head_id": F.max("doc_id").over(unbounded_text_window),
            "copies": F.count("*").over(unbounded_text_window),
        }
    )
    is_multi_page_head = F.col("is_head") & (F.col("pages") > 1)
    return ranked.drop("slot", "local_depth").withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.when(is_multi_page_head, F.col("content")),
        }
    )


def _resolve_duplicates(index: HashIndex) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to the entries, merging duplicate groups across overflow pages."""
    head_rows = index.entries.filter(F.isnotnull("content"))
    text_groups = head_rows.groupBy("key", "content").agg(
        F.max(F.struct("head_id", "page")).alias("best"),
        F.sum("copies").alias("group_size"),
    )
    group_lookup = head_rows.join(text_groups, ["key", "content"]).select(
        "key", "page", "link", "best", "group_size"
    )
    is_canonical = F.col("is_head") & (F.col("page") == F.col("best.page"))
    multi_page = (
        index.entries.filter(F.col("pages") > 1)
        .join(group_lookup, ["key", "page", "link"])
        .withColumns({"keep_id": F.col("best.head_id"), "kept": is_canonical})
    )
    single_page = index.entries.filter(F.col("pages") == 1).withColumns(
        {
            "keep_id": F.col("head_id"),
            "group_size": F.col("copies"),
            "kept": F.col("is_head"),
        }
    )
    return single_page.unionByName(multi_page.drop("best"))
