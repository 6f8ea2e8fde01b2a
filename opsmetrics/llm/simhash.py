"""Near-duplicate detection with SimHash, using a grid range join over per-segment bit counts.

Each fingerprint is embedded as a point with one coordinate per two-bit segment: that segment's popcount. Flipping a
bit changes one coordinate by 1, so the Manhattan distance between points is a lower bound on the Hamming distance.

A single grid over all 32 axes would have too many neighbouring cells to probe. The axes are therefore split across
grids so that points within range are at most one step apart in at least one grid. In each grid, a point is assigned
to a home cell and probes the cells one step above it. Candidate pairs are filtered by the Manhattan bound and then
verified against the exact Hamming distance.

Identical fingerprints are deduplicated, skewed cells are split into tiles, and tasks emit a spanning forest instead
of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from opsmetrics.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    batch_by_size,
)
from opsmetrics.llm.corpus import (
    filter_by_row_keys,
    row_key,
    get_shuffle_partitions,
    text_bytes,
    with_group_minimum,
)
from opsmetrics.llm.tasks import Columns, map_slices, map_partitions
from opsmetrics.operators.graph import connected_components
from opsmetrics.session import snapshot

HASH_SEED = 42
SEGMENTS = 32
SHINGLE_BATCH_SIZE = 1 << 16
PAIR_BATCH_SIZE = 1 << 20
# Sample one in N points to detect skewed cells. This affects only the tiling, not the results.
SKEW_SAMPLING_INTERVAL = 16
# Maximum expected number of false-positive candidates per point.
MAX_FALSE_CANDIDATES = 5_000
# Probabilities that two random segments have the same popcount, and that the second has one more bit set.
_SAME_COUNT, _ONE_MORE = 3 / 8, 1 / 4
# Mask for the low bit of each segment.
_LOW_BITS = np.uint64(0x5555555555555555)


@dataclass(frozen=True)
class GridLayout:
    """Range join layout: axes are split into ``groups`` groups, and each combination of ``spanned`` groups is a grid.

    The layout affects only cost, not results. With ``GridLayout(2, 1)``, each point expands to about 26 rows and 7 in
    a million unrelated pairs collide. Ten billion points use ``GridLayout(8, 5)``, with 56 rows per point and a
    collision rate below 2 in ten million. ``tile_points`` is the approximate maximum number of points per tile.
    """

    groups: int = 2
    spanned: int = 1
    tile_points: int = 1024

    @classmethod
    def for_points(cls, num_points: int, max_distance: int) -> GridLayout:
        """Choose disjoint grids or, if they yield too many false candidates, the smallest layout that does not."""

        def estimate_cost(layout: GridLayout) -> tuple[float, float]:
            rows, collisions = layout.load(max_distance)
            return max(collisions * num_points, MAX_FALSE_CANDIDATES), (
                0 if layout == disjoint else rows
            )

        disjoint = cls(groups=max_distance // 2 + 1)
        layouts = (
            cls(groups, spanned)
            for groups in range(1, SEGMENTS + 1)
            for spanned in range(1, groups + 1)
        )
        return min(
            (layout for layout in layouts if layout.reach(max_distance) <= 1),
            key=estimate_cost,
            default=disjoint,
        )

    def load(self, max_distance: int) -> tuple[float, float]:
        """Return the expected number of rows per random point and of cell collisions per unrelated pair."""
        base_width, wide_groups = divmod(SEGMENTS, self.groups)
        needs_probe = self.reach(max_distance) == 1
        rows = 0.0
        collisions = 0.0
        for num_wide in range(self.spanned + 1):
            num_grids = comb(wide_groups, num_wide) * comb(
                self.groups - wide_groups, self.spanned - num_wide
            )
            num_axes = self.spanned * base_width + num_wide
            # On average a quarter of a point's axes have both bits set, leaving no higher cell to probe.
            rows += num_grids * (1 + needs_probe * num_axes * 3 / 4)
            collisions += (
                num_grids
                * _SAME_COUNT ** (num_axes - 1)
                * (_SAME_COUNT + needs_probe * num_axes * 2 * _ONE_MORE)
            )
        return rows, collisions

    def axes(self) -> list[np.ndarray]:
        """Return the axis indices of each grid."""
        groups = np.array_split(np.arange(SEGMENTS), self.groups)
        return [
            np.concatenate(grid_groups)
            for grid_groups in combinations(groups, self.spanned)
        ]

    def reach(self, max_distance: int) -> int:
        """Return the worst-case distance between two in-range points in the grid where they are closest."""
        per_group, remainder = divmod(max_distance, self.groups)
        return self.spanned * per_group + max(0, self.spanned + remainder - self.groups)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    layout: GridLayout | None = None,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected component
    is identified by its smallest id. Null, empty or blank texts have fingerprint zero and are linked normally. Long
    texts are not truncated. Documents with null ids still connect others, but ``component_id`` is null only if all ids
    in the component are null. Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    return _cluster_documents(docs, shingle_words, max_distance, layout).select(
        "row.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first_row.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    layout: GridLayout | None = None,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, the one with the smallest id, preserving all columns."""
    clustered = _cluster_documents(docs, shingle_words, max_distance, layout)
    return filter_by_row_keys(
        docs, clustered.filter(F.col("row") == F.col("first_row")).select("row")
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 3, layout: GridLayout | None = None
) -> DataFrame:
    """Return edges ``a``-``b`` between ``fingerprint`` values (longs) with the same connectivity as all in-range pairs.

    If ``layout`` is omitted, finer grids are chosen as the row count grows, so false candidates never dominate.
    """
    layout = layout or GridLayout.for_points(fingerprints.count(), max_distance)
    if layout.reach(max_distance) > 1:
        raise ValueError(
            f"{layout} cannot find all pairs at a distance of {max_distance}; use more groups."
        )
    assign_partition = partial(
        _assign_grid_cells, axes=layout.axes(), visit=layout.reach(max_distance) == 1
    )

    def assign_cells(points: DataFrame) -> DataFrame:
        return map_partitions(
            points.select("fingerprint").distinct(),
            assign_partition,
            "cell long, fingerprint long, resides boolean",
        )

    sample = fingerprints.filter(
        F.pmod(F.hash("fingerprint"), SKEW_SAMPLING_INTERVAL) == 0
    )
    # Salt each skewed cell into buckets of half the tile size; each pair of buckets forms a tile.
    estimated_salts = F.ceil(
        F.count("*") * SKEW_SAMPLING_INTERVAL * 2 / layout.tile_points
    )
    salt_counts = (
        assign_cells(sample).groupBy("cell").agg(estimated_salts.alias("parts"))
    )
    num_salts = F.coalesce("parts", F.lit(1))
    point = F.struct("fingerprint", "resides")
    salt = F.pmod(F.xxhash64("fingerprint"), num_salts)
    tiles = (
        assign_cells(fingerprints)
        .join(salt_counts.filter(F.col("parts") > 2), "cell", "left")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .groupBy("cell", F.least(salt, "other_part"), F.greatest(salt, "other_part"))
        .agg(
            F.collect_list(point).alias("points"),
            F.bool_or("resides").alias("inhabited"),
        )
        .filter(F.col("inhabited") & (F.size("points") > 1))
    )
    return map_partitions(
        tiles.select("points"),
        partial(_find_tile_edges, max_distance=max_distance),
        "a long, b long",
    )


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of a text. A bit is set if it is set in more than half of the shingle hashes.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A non-blank text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + shift : start + shift + SHINGLE_BATCH_SIZE]
            for shift in range(width)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, layout: GridLayout | None
) -> DataFrame:
    """Return each document's ``row`` key, ``fingerprint`` and ``first_row``, the smallest row key in its component."""

    def fingerprint_slice(batch: pa.RecordBatch) -> Columns:
        return batch["row"], [
            compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]

    texts = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    schema = f"row {texts.schema['row'].dataType.simpleString()}, fingerprint long"
    fingerprints = snapshot(map_slices(texts, fingerprint_slice, schema, "text"))
    components = connected_components(
        build_similarity_edges(fingerprints, max_distance, layout)
    )
    salted = fingerprints.withColumn(
        "salt", F.pmod(F.xxhash64("row"), get_shuffle_partitions(docs))
    )
    salted_groups = (
        salted.groupBy("fingerprint", "salt")
        .agg(F.min("row").alias("least_row"))
        .join(components, F.col("fingerprint") == F.col("node"), "left")
        .select(
            "fingerprint",
            "salt",
            "least_row",
            F.coalesce("component", "fingerprint").alias("root"),
        )
    )
    return salted.join(
        with_group_minimum(salted_groups, "root", "least_row", "first_row"),
        ["fingerprint", "salt"],
    )


def _embed_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Encode each segment's popcount in unary, so the Manhattan distance of two points is the popcount of their XOR."""
    shifted = fingerprints >> 1
    return ((fingerprints | shifted) & _LOW_BITS) | (
        (fingerprints & shifted & _LOW_BITS) << 1
    )


def _assign_grid_cells(
    batches: Iterator[pa.RecordBatch], axes: list[np.ndarray], visit: bool
) -> Iterator[Columns]:
    """Yield each point's home and probe cells. A cell id is a random linear combination of its coordinates."""
    strides = (
        mix64(np.arange(1, len(axes) * SEGMENTS + 1))
        .view(np.int64)
        .reshape(-1, SEGMENTS)
    )
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        counts = np.bitwise_count(
            (fingerprints[:, None] >> 2 * np.arange(SEGMENTS)) & 3
        ).astype(np.int64)
        for grid_axes, stride in zip(axes, strides):
            home_cells = (counts[:, grid_axes] + 1) @ stride[grid_axes]
            yield home_cells, fingerprints, np.ones(len(fingerprints), bool)
            if visit:
                probe_indices, axis = np.nonzero(counts[:, grid_axes] < 2)
                yield home_cells[probe_indices] + stride[grid_axes[axis]], fingerprints[
                    probe_indices
                ], np.zeros(len(probe_indices), bool)


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Yield edges by comparing each tile's home-cell points with all its other points, in bounded batches of pairs."""
    for batch in batches:
        sizes = batch["points"].value_lengths().to_numpy()
        points = batch["points"].flatten()
        fingerprints = points.field("fingerprint").to_numpy().view(np.uint64)
        home_indices = np.flatnonzero(
            points.field("resides").to_numpy(zero_copy_only=False)
        )
        embedded = _embed_fingerprints(fingerprints)
        tile_ids = lengths_to_parent_indices(sizes)[home_indices]
        tile_starts = lengths_to_offsets(sizes)
        for chunk in batch_by_size(sizes[tile_ids], PAIR_BATCH_SIZE):
            pair_counts = sizes[tile_ids[chunk]]
            left = np.repeat(home_indices[chunk], pair_counts)
            right = concat_ranges(tile_starts[tile_ids[chunk]], pair_counts)
            in_range = (
                np.bitwise_count(embedded[left] ^ embedded[right]) <= max_distance
            ) & (left != right)
            a = fingerprints[left[in_range]]
            b = fingerprints[right[in_range]]
            verified = np.bitwise_count(a ^ b) <= max_distance
            yield _build_star_edges(
                a[verified].view(np.int64), b[verified].view(np.int64)
            )


def _build_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``a``-``b`` to one edge per non-root node, linking it to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    while not np.array_equal(left, right):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
    is_non_root = nodes[roots] != nodes
    return nodes[roots][is_non_root], nodes[is_non_root]
