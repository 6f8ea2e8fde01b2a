"""Exact substring deduplication with a distributed, sparse suffix array.

1. Sample suffixes from each text by minimizer, so identical passages are sampled identically (see ``suffixes``).
   Suffixes with a unique prefix cannot match and are filtered out before any text is shuffled.
2. Range-partition the remaining suffixes into buckets by prefix, using sampled splitters.
3. Sort each bucket with multikey quicksort and find duplicates from the longest common prefixes of adjacent suffixes.
4. Salt skewed prefixes that exceed one bucket across several. Each of those buckets emits one copy of every distinct
   window for cross-bucket comparison.

Hashes only select candidate suffixes. Matches are verified byte by byte, with no false positives or false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    mix64,
    concat_ranges,
    batch_by_size,
)
from opsmetrics.llm.corpus import doc_id, get_shuffle_partitions, text_bytes
from opsmetrics.llm.suffixes import (
    MAX_WINDOW_BYTES,
    group_equal_windows,
    sample_suffixes,
)
from opsmetrics.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_groups,
    map_slices,
    map_partitions,
    slices,
)
from opsmetrics.session import snapshot

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
MAX_PREFIX_BYTES = 64
MAX_SPLITTER_BYTES = 1 << 30
# Composite join key that identifies a document even if its id is null or not unique.
_TEXT_KEY_COLUMNS = ["name", "check"]
_SUFFIX_COLUMNS = "name long, check int, anchor int, near short, far short, echo int"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 100_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Returns one row per document with ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges, and the ``kept``
    bytes, which may split a multi-byte character. All occurrences are removed, including overlapping ones, and matches
    never span document boundaries. ``bucket_suffixes`` is the approximate maximum number of suffixes a task sorts at
    once, at roughly 1.5 KB each; it does not affect the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts are sampled in blocks.
    Null ids are allowed, and duplicate rows count as matches of each other. Empty input returns no rows, and extra
    columns are ignored.
    """
    if not 8 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 8 and {MAX_WINDOW_BYTES}.")
    prefix_len = min(max(1 << (min_bytes // 3).bit_length() - 1, 8), MAX_PREFIX_BYTES)
    size_kwargs = {"window": min_bytes, "lead": prefix_len}
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    texts = texts.withColumns(
        {"name": F.coalesce("doc_id", F.xxhash64("text")), "check": F.hash("text")}
    )

    sampling = min(max(bucket_suffixes // 16, 1), 32)
    sample_fn = partial(_sample_suffix_batches, sampling=sampling, **size_kwargs)
    sampled = map_partitions(
        texts,
        sample_fn,
        f"{_SUFFIX_COLUMNS}, lead_group long, repeated boolean, lead binary",
    )
    has_duplicate_prefix = F.col("repeated") | (
        F.count("*").over(Window.partitionBy("lead_group")) > 1
    )
    suffixes = snapshot(
        sampled.withColumn("repeated", has_duplicate_prefix)
        .where("repeated")
        .drop("lead_group", "repeated")
    )

    splitters = _select_splitters(
        suffixes.where(F.isnotnull("lead")).select("lead"),
        bucket_suffixes // sampling,
        prefix_len,
    )
    suffixes_by_text = suffixes.groupBy(_TEXT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("anchor", "near", "far", "echo")).alias("suffixes")
    )
    assign_fn = partial(
        _assign_buckets,
        splitters=docs.sparkSession.sparkContext.broadcast(splitters),
        **size_kwargs,
    )
    assigned = map_partitions(
        texts.join(suffixes_by_text, _TEXT_KEY_COLUMNS),
        assign_fn,
        f"{_SUFFIX_COLUMNS}, bytes binary, bucket int, is_cut boolean",
    )
    buckets = assigned.repartitionById(
        min(len(splitters) + 1, get_shuffle_partitions(docs)), "bucket"
    )

    find_duplicates_fn = partial(_find_bucket_duplicates, window=min_bytes)
    candidates = map_groups(
        buckets,
        ["bucket"],
        find_duplicates_fn,
        "name long, check int, start int, end int, probe binary",
    )
    is_confirmed = F.isnull("probe")
    # Each bucket emits a given probe once. Confirmed ranges are partitioned by document only to avoid skew.
    probe_window = Window.partitionBy("probe", F.when(is_confirmed, F.col("name")))
    duplicates = candidates.withColumn(
        "repeated", is_confirmed | (F.count("*").over(probe_window) > 1)
    ).where("repeated")
    ranges_by_text = duplicates.groupBy(_TEXT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    return map_slices(
        texts.join(ranges_by_text, _TEXT_KEY_COLUMNS, "left"),
        _remove_ranges,
        RESULT_SCHEMA,
        "text",
    )


def _sample_suffix_batches(
    batches: Iterator[pa.RecordBatch], window: int, lead: int, sampling: int
) -> Iterator[Columns]:
    """Yield metadata for the sampled suffixes, without their text.

    About one in ``sampling`` includes its prefix of ``lead`` bytes as a candidate splitter. Suffixes with equal
    prefixes share a ``lead_group``. Within a slice, only the first occurrence of a prefix needs that key; the rest get
    pseudorandom keys, so a very common passage does not cause skew.
    """
    for texts in slices(batches, "text", 16 * SLICE_BYTES):
        data, text_offsets = flatten_bytes(texts["text"])
        if not (blocks := list(sample_suffixes(data, text_offsets, window, lead))):
            continue
        text_indices, positions, min_offsets, max_offsets, repeat_extents, hashes = (
            np.concatenate(blocks, axis=1)
        )
        doc_keys = texts["name"].to_numpy()[text_indices]
        anchors = positions - text_offsets[text_indices]
        id_hashes = _hash_suffix_ids(doc_keys, anchors)
        prefix_hashes = pd.Series(hashes)
        group_keys = np.where(
            prefix_hashes.duplicated(), id_hashes.view(np.int64), hashes
        )
        is_repeated = prefix_hashes.duplicated(keep=False).to_numpy() | (
            repeat_extents > 0
        )
        is_sampled = id_hashes % sampling == 0
        samples = _extract_substrings(data, positions, is_sampled * lead).take(
            pa.array(np.arange(len(positions)), mask=~is_sampled)
        )
        yield doc_keys, texts["check"].take(
            text_indices
        ), anchors, min_offsets, max_offsets, repeat_extents, group_keys, is_repeated, samples


def _select_splitters(samples: DataFrame, max_per_bucket: int, lead: int) -> np.ndarray:
    """Select evenly spaced prefixes from the sorted samples, enough to give every task a bucket.

    A frequent prefix may be selected more than once.
    """
    count = samples.count()
    step = max(min(max_per_bucket, count // get_shuffle_partitions(samples)), 1)
    if count // step * lead > MAX_SPLITTER_BYTES:
        raise ValueError(
            "The splitters would be too large to broadcast; raise bucket_suffixes."
        )
    # Row numbers restart in each range partition, so shift them by a per-partition offset.
    row_number = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    splitters = (
        samples.orderBy("lead")
        .withColumn("turn", row_number)
        .where(F.pmod("turn", step) == 0)
    )
    return np.sort(
        np.array(splitters.select("lead").toArrow()["lead"].to_pylist(), f"S{lead}")
    )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast, window: int, lead: int
) -> Iterator[Columns]:
    """Assign each suffix a ``bucket`` and attach the ``bytes`` its windows cover. ``is_cut`` flags salted prefixes."""
    for texts in slices(batches, "text"):
        data, text_offsets = flatten_bytes(texts["text"])
        parent_indices, suffixes = _flatten_struct_lists(texts["suffixes"])
        for chunk in batch_by_size(np.full(len(parent_indices), window), SLICE_BYTES):
            text_indices, (anchors, min_offsets, max_offsets, repeat_extents) = (
                parent_indices[chunk],
                suffixes[:, chunk],
            )
            doc_keys = texts["name"].to_numpy()[text_indices]
            positions = text_offsets[text_indices] + anchors
            prefixes = (
                data[positions[:, None] + np.arange(lead)].view(f"S{lead}").ravel()
            )
            first, last = (
                np.searchsorted(splitters.value, prefixes, side)
                for side in ("left", "right")
            )
            buckets = last - _hash_suffix_ids(doc_keys, anchors + 1).view(
                np.int64
            ) % np.maximum(last - first, 1)
            substrings = _extract_substrings(
                data, positions - max_offsets, max_offsets - min_offsets + window
            )
            yield doc_keys, texts["check"].take(
                text_indices
            ), anchors, min_offsets, max_offsets, repeat_extents, substrings, buckets, last - first > 1


def _find_bucket_duplicates(bucket: pa.Table, window: int) -> Iterator[Columns]:
    """Yield the duplicate byte ranges within a bucket, plus a ``probe`` for each distinct window of a salted prefix."""
    int_columns = ("name", "check", "anchor", "near", "far", "echo")
    doc_keys, checksums, anchors, min_offsets, max_offsets, repeat_extents = (
        bucket[name].to_numpy().astype(np.int64) for name in int_columns
    )
    is_salted = bucket["is_cut"].to_numpy()
    data, byte_offsets = flatten_bytes(bucket["bytes"].combine_chunks())
    positions = byte_offsets[:-1] + max_offsets
    # Every window of a suffix contains its anchor, so its duplicate windows form one contiguous range.
    min_matched = np.where(repeat_extents > 0, min_offsets, window)
    max_matched = np.where(repeat_extents > 0, max_offsets, -1)
    for offset, suffix_indices, group_ids in group_equal_windows(
        data, positions, min_offsets, max_offsets, window
    ):
        duplicates = suffix_indices[np.bincount(group_ids)[group_ids] > 1]
        min_matched[duplicates], max_matched[duplicates] = np.minimum(
            min_matched[duplicates], offset
        ), np.maximum(max_matched[duplicates], offset)
        if (salted_mask := is_salted[suffix_indices]).any():
            probe_indices = suffix_indices[salted_mask][
                np.unique(group_ids[salted_mask], return_index=True)[1]
            ]
            starts = anchors[probe_indices] - offset
            probes = _extract_substrings(
                data,
                positions[probe_indices] - offset,
                np.full(len(probe_indices), window),
            )
            yield doc_keys[probe_indices], checksums[
                probe_indices
            ], starts, starts + window, probes
    matches = np.flatnonzero(max_matched >= 0)
    starts = anchors - max_matched
    ends = anchors - min_matched + window + repeat_extents
    yield doc_keys[matches], checksums[matches], starts[matches], ends[
        matches
    ], pa.nulls(len(matches), pa.binary())


def _remove_ranges(texts: pa.RecordBatch) -> Columns:
    """Merge each text's overlapping or adjacent ranges and remove the bytes they cover."""
    data, text_offsets = flatten_bytes(texts["text"])
    text_indices, ranges = _flatten_struct_lists(texts["ranges"])
    # Leave a one-byte gap between texts so that ranges never merge across documents.
    padded_offsets = text_offsets + np.arange(len(text_offsets))
    starts, ends = np.sort(ranges + padded_offsets[text_indices])
    merges_with_next = starts[1:] <= ends[:-1]
    starts = np.delete(starts, np.flatnonzero(merges_with_next) + 1)
    ends = np.delete(ends, np.flatnonzero(merges_with_next))
    text_indices = np.searchsorted(padded_offsets, starts, "right") - 1
    range_offsets = np.searchsorted(starts, padded_offsets)
    removed_ranges = pa.StructArray.from_arrays(
        [starts - padded_offsets[text_indices], ends - padded_offsets[text_indices]],
        ["start", "end"],
    )
    segment_lengths = np.diff(
        np.column_stack([starts - text_indices, ends - text_indices]).ravel(),
        prepend=0,
        append=len(data),
    )
    output_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    output_offsets = text_offsets - lengths_to_offsets(ends - starts)[range_offsets]
    return (
        texts["doc_id"],
        np.diff(text_offsets),
        to_list_array(removed_ranges, range_offsets),
        to_binary_array(output_bytes, output_offsets),
    )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of integer structs into parent row indices and a 2D array with one row per field."""
    parent_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return parent_indices, np.array(
        [field.to_numpy() for field in lists.flatten().flatten()], np.int64
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _hash_suffix_ids(doc_keys: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return a pseudorandom value per suffix that is deterministic across task retries."""
    return mix64(mix64(doc_keys) + anchors.astype(np.uint64))
