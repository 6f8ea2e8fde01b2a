"""Tests for SimHash fingerprints and the grid range join against a brute-force reference."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64

from opsmetrics.llm import queries, simhash
from opsmetrics.llm.corpus import filter_by_row_keys, read_corpus_table, row_key
from opsmetrics.llm.simhash import GridLayout
from opsmetrics.session import snapshot
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows, sample_folder


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle.encode(), 42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_fingerprints(fingerprints, max_distance: int = 3) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def expected_components(rows) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    components = cluster_fingerprints(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(sort_rows(doc_fingerprints))
        if doc_id is not None
    }
    return sort_rows(
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "One"),
        (21, "oNE\x0b"),
        (22, "one two"),
        (23, "É a b"),
        (24, "é a b"),
        (25, "a b c d"),
    ]
    # Documents 30 and 31 are connected only through the row with a null doc_id.
    rows += [
        (30, generate_text(1, 900)),
        (31, generate_text(1, 960)),
        (None, generate_text(1, 935)),
    ]
    expected = expected_components(rows)
    assert (
        collect_sorted_rows(
            simhash.find_near_duplicates(make_documents_df(spark, rows))
        )
        == expected
    )
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 30})
        > 1
    )


def test_query_matches_brute_force(spark):
    expected = expected_components(
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    )
    assert (
        collect_sorted_rows(queries.near_copies(spark, sample_folder("sf0.01")))
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "grids"),
    [
        (3, None),
        (3, GridLayout(tile_points=16)),
        (3, GridLayout(5, 2)),
        (3, GridLayout.for_points(10**10, 3)),
        (1, None),
        (6, None),
    ],
    ids=str,
)
def test_grid_join_preserves_components_for_sparse_pairs_and_dense_clusters(
    spark, max_distance, grids
):
    rng = Random(0)

    def flip_random_bits(fingerprint: int, num_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    unsigned = [
        *centres,
        *(flip_random_bits(centre, 1 + n % 8) for n, centre in enumerate(centres)),
    ]
    unsigned += [flip_random_bits(centres[5], rng.randint(1, 4)) for _ in range(300)]
    fingerprints = np.array(unsigned, np.uint64).view(np.int64).tolist()
    edges = simhash.build_similarity_edges(
        make_df(spark, "fingerprint long", *zip(fingerprints)), max_distance, grids
    ).collect()
    assert connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, max_distance
    )


@pytest.mark.parametrize(
    "grids", [GridLayout(4, 1), GridLayout(5, 2), GridLayout(3, 1)], ids=str
)
def test_estimated_load_matches_simulation_with_random_points(grids):
    points = (
        np.random.default_rng(0)
        .binomial(2, 0.5, (1500, simhash.SEGMENTS))
        .astype(np.int8)
    )
    radius = grids.reach(3)
    pairs = np.triu_indices(len(points), 1)
    rows_per_point = sum(
        1 + radius * (points[:, axes] < 2).sum(axis=1).mean() for axes in grids.axes()
    )
    axis_distances = np.abs(points[pairs[0]] - points[pairs[1]])
    collision_rate = sum(
        (axis_distances[:, axes].sum(axis=1) <= radius).mean() for axes in grids.axes()
    )
    assert grids.load(3) == pytest.approx((rows_per_point, collision_rate), rel=0.25)


@pytest.mark.parametrize("points", [0, 10**4, 10**6, 10**8, 10**10, 10**11])
def test_false_candidates_per_point_stay_bounded_as_corpus_grows(points):
    rows_per_point, collision_rate = GridLayout.for_points(points, 3).load(3)
    assert (
        rows_per_point <= 120
        and collision_rate * points <= simhash.MAX_FALSE_CANDIDATES
    )


def test_rejects_grid_layout_that_could_miss_pairs(spark):
    with pytest.raises(ValueError, match="more groups"):
        simhash.build_similarity_edges(
            make_df(spark, "fingerprint long"), 4, GridLayout()
        )


def test_drop_near_duplicates_keeps_smallest_id_per_component(spark):
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (31, generate_text(1, 900)), (30, generate_text(1, 901))],
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "fingerprint") == [
        (doc_id, "extra") for doc_id in (None, -8, 1, 4, 5, 5, 30)
    ]


def test_filter_by_row_keys_shuffles_each_side_once(spark):
    docs = read_corpus_table(spark, sample_folder("sf0.001"), "documents")
    keys_df = snapshot(docs.union(docs).select(row_key().alias("row")))
    filtered_df = filter_by_row_keys(docs, keys_df.hint("merge"))
    assert get_physical_plan(filtered_df).count("hashpartitioning") == 2
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(docs)


def test_empty_input_returns_no_components(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).isEmpty()
