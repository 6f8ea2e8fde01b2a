"""Tests for substring deduplication against a brute-force count of all sliding windows."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from opsmetrics.llm import queries, suffix_dedup, tasks
from opsmetrics.llm.suffixes import multikey_quicksort
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows, sample_folder, force_shuffle_partitions


def expected_removals(rows, window: int) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        text[start : start + window]
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduped_bytes,
            )
        )
    return sort_rows(results)


def run_suffix_dedup(spark, rows, window: int, **settings) -> list[tuple]:
    results = suffix_dedup.remove_duplicate_substrings(
        make_documents_df(spark, rows), window, **settings
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


@pytest.mark.parametrize("shape", [(0, 3), (1, 3), (500, 6)])
def test_multikey_quicksort_orders_rows_with_long_common_prefixes(shape):
    keys = np.random.default_rng(0).integers(3, size=shape).astype(np.uint64)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


def test_duplicates_must_reach_minimum_length_and_not_cross_document_boundaries(spark):
    letters = "".join(Random(0).choices("abcdefghijklmnop", k=1000))
    at_min_length = letters[:200]
    below_min_length = letters[300:499]
    split_text = letters[600:900]
    texts = [
        f"1{at_min_length}2{below_min_length}3",
        f"4{below_min_length}5{at_min_length}",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    assert [row[2] for row in run_suffix_dedup(spark, enumerate(texts), 200)] == [
        [(1, 201)],
        [(201, 401)],
        [],
        [],
        [],
    ]


def test_edge_case_and_periodic_texts_match_brute_force(spark):
    periodic_texts = [
        "a" * 200,
        "b" * 201,
        "ab" * 70_000,
        "xyz" * 67,
        "stutter " * 90 + generate_text(3, 50) + " again" * 40,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(periodic_texts, 100),
        (200, generate_text(8, 60_000)[-100_000:]),
    ]
    assert run_suffix_dedup(spark, rows, 200) == expected_removals(rows, 200)


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(8, 100_000), (19, 40), (30, 7), (50, 300)]
)
def test_small_alphabet_texts_match_brute_force_regardless_of_bucket_size(
    spark, window, bucket_suffixes
):
    rng = Random(window)
    fragments = [
        "".join(rng.choices("abé", k=rng.randint(1, window))) for _ in range(25)
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(40)
    ]
    assert run_suffix_dedup(
        spark, rows, window, bucket_suffixes=bucket_suffixes
    ) == expected_removals(rows, window)


def test_skewed_substring_is_split_across_buckets_and_matches_brute_force(
    spark, monkeypatch
):
    rows = [
        (
            n,
            f"{generate_text(n // 2, 15)} {generate_text(0, 24)} {generate_text(1000 + n, 15)}",
        )
        for n in range(600)
    ]
    bucket_sizes = []

    def record_bucket_sizes(suffixes_df, *args):
        bucket_sizes.extend(
            row["count"] for row in suffixes_df.groupBy("bucket").count().collect()
        )
        assert not suffixes_df.filter("is_cut").isEmpty()
        return tasks.map_groups(suffixes_df, *args)

    monkeypatch.setattr(suffix_dedup, "map_groups", record_bucket_sizes)
    with force_shuffle_partitions(spark, 4):
        assert run_suffix_dedup(
            spark, rows, 200, bucket_suffixes=64
        ) == expected_removals(rows, 200)
    assert max(bucket_sizes) < 200


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, [], 200) == []


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.001")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(removed_spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, deduped_bytes in expected_removals(
            rows, 200
        )
    ]
    assert (
        collect_sorted_rows(queries.repeated_passages(spark, sample_folder("sf0.001")))
        == expected
    )
