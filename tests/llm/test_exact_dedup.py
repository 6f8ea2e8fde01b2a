"""Tests for exact deduplication against a dict-based reference, and for the hash index structure."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from opsmetrics.llm import exact_dedup, queries
from opsmetrics.llm.specs import EXACT_COPIES_SQL
from opsmetrics.session import snapshot
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    query_sample_table,
)
from tests.support import get_physical_plan, collect_sorted_rows, sample_folder

# A third of the rows share the same text; some others differ only in case, whitespace or Unicode normalization.
ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, generate_text(0 if n % 3 == 0 else n % 200, 20)) for n in range(300)),
    *enumerate(["é", "é", "É", "é "], 900),
]
INDEX_SETTINGS = [{}, {"bucket_bytes": 2_000}, {"bucket_bytes": 2_000, "key_bits": 3}]


def expected_dedup_rows(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append((doc_id,))
    return sort_rows(
        (
            doc_id,
            ids[-1][0],
            len(ids),
            rank == len(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, group in ids_by_text.items()
        for ids in [sort_rows(group)]
        for rank, (doc_id,) in enumerate(ids, 1)
    )


@pytest.mark.parametrize("settings", INDEX_SETTINGS, ids=str)
def test_duplicates_match_reference_despite_hash_collisions(spark, settings):
    assert collect_sorted_rows(
        exact_dedup.find_exact_duplicates(make_documents_df(spark, ROWS), **settings)
    ) == expected_dedup_rows(ROWS)


def test_only_overflowing_buckets_split_and_hot_key_spans_multiple_pages(spark):
    index = exact_dedup.build_index(
        make_documents_df(spark, ROWS[len(EDGE_CASE_ROWS) :]), bucket_bytes=2_000
    )
    buckets = index.directory.groupBy("bucket", "local_depth").count().collect()
    assert all(
        bucket["count"] == 2 ** (index.depth - bucket.local_depth) for bucket in buckets
    )
    assert min(bucket.local_depth for bucket in buckets) < index.depth
    assert (
        index.entries.groupBy("bucket", "page").count().agg(F.max("count")).first()[0]
        < 50
    )


def test_hash_collisions_are_chained(spark):
    index = exact_dedup.build_index(
        make_documents_df(spark, enumerate("abcdefgh")), key_bits=1
    )
    assert index.entries.select("key").distinct().count() <= 2
    assert index.entries.select("key", "link").distinct().count() == 8


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, -8, 2, 3, 4, 5, 5)
    ]


@pytest.mark.parametrize("settings", INDEX_SETTINGS[1:], ids=str)
def test_drop_duplicates_keeps_canonical_rows_across_overflow_pages_and_collisions(
    spark, settings
):
    deduped_df = exact_dedup.drop_exact_duplicates(
        make_documents_df(spark, ROWS), **settings
    )
    expected = [
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in expected_dedup_rows(ROWS)
        if is_kept
    ]
    assert collect_sorted_rows(
        deduped_df.select("doc_id", F.sha2("text", 256))
    ) == sort_rows(expected)


def test_drop_duplicates_preserves_null_text_and_handles_empty_input(spark):
    docs = make_documents_df(spark, [(1, ""), (2, None)]).withColumns(
        {name: F.lit(7) for name in ("document", "content")}
    )
    assert collect_sorted_rows(
        exact_dedup.drop_exact_duplicates(docs), "doc_id", "text", "document", "content"
    ) == [(2, None, 7, 7)]
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_plans_have_no_python_operators_and_empty_input_has_no_duplicates(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        exact_dedup,
        "snapshot",
        lambda df: plans.append(get_physical_plan(df)) or snapshot(df),
    )
    duplicates_df = exact_dedup.find_exact_duplicates(
        spark.range(0).selectExpr("id AS doc_id", "'a' AS text")
    )
    assert duplicates_df.isEmpty()
    assert not any(
        operator in plan
        for plan in [*plans, get_physical_plan(duplicates_df)]
        for operator in ("Python", "Arrow", "ExistingRDD")
    )


def test_query_matches_reference_sql(spark):
    assert collect_sorted_rows(
        queries.exact_copies(spark, sample_folder("sf0.01"))
    ) == query_sample_table(EXACT_COPIES_SQL, "documents")
