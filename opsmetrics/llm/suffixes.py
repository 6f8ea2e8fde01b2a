"""Task-local suffix operations: sampling suffixes from texts, and sorting and comparing them within a bucket.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position of its minimizer, the substring
of ``prefix_len`` bytes with the smallest hash. The minimizer depends only on the window's bytes, so equal windows have
their anchors at the same *offset*, and only suffixes that start at anchors need sorting. Consecutive windows usually
share an anchor, so a sampled suffix represents all windows from a minimum to a maximum offset (the ``near`` and ``far``
columns).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from opsmetrics.llm.arrays import (
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)

BLOCK_WINDOWS = 1 << 16
_POSITION_BITS = 20
MAX_WINDOW_BYTES = 4096


def sample_suffixes(
    data: np.ndarray, text_offsets: np.ndarray, window: int, prefix_len: int
) -> Iterator[np.ndarray]:
    """Sample suffixes block by block, so that every window of every text maps to exactly one suffix.

    Yields arrays whose rows are the text index, anchor (a position in ``data``), minimum offset, maximum offset, repeat
    extent and prefix hash. Periodic text would produce one suffix per period, so only the first is kept. Its repeat
    extent (the ``echo`` column) is the number of additional bytes that the repeats cover.
    """
    for block_start in range(0, len(data) - window + 1, BLOCK_WINDOWS):
        block = data[block_start : block_start + BLOCK_WINDOWS + window - 1]
        hashes = _hash_prefixes(block, prefix_len)
        packed_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_keys, window - prefix_len + 1)
        run_starts = find_run_starts(minimizers)
        anchors = (minimizers[run_starts] % (1 << _POSITION_BITS)).astype(np.int64)
        text_indices = np.searchsorted(text_offsets, block_start + anchors, "right") - 1
        max_offsets = anchors - np.maximum(
            run_starts, text_offsets[text_indices] - block_start
        )
        min_offsets = anchors - np.minimum(
            np.append(run_starts[1:], len(minimizers)) - 1,
            text_offsets[text_indices + 1] - block_start - window,
        )
        suffixes = np.stack(
            [
                text_indices,
                anchors,
                min_offsets,
                max_offsets,
                np.zeros_like(max_offsets),
                hashes[anchors].view(np.int64),
            ]
        )
        suffixes = _collapse_periodic_suffixes(
            suffixes[:, min_offsets <= max_offsets], block, window
        )
        suffixes[1] += block_start
        yield suffixes


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` (Bentley and Sedgewick, 1997).

    Each iteration splits all unsorted partitions three ways on one key of a random pivot row. The equal partition
    advances to the next key, so a prefix shared by many suffixes is read only once.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        partition_ids = lengths_to_parent_indices(sizes)
        rows = order[positions]
        values = keys[rows, depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        subpartition_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(subpartition_ids, kind="stable")]
        counts = np.bincount(subpartition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def group_equal_windows(
    data: np.ndarray,
    anchors: np.ndarray,
    min_offsets: np.ndarray,
    max_offsets: np.ndarray,
    window: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each offset, the indices of the suffixes with a window at that offset, and those windows' group ids.

    Windows share a group id if and only if they are equal. Suffixes are sorted twice: by their own bytes, and by the
    preceding bytes in reverse. Two windows are equal if every adjacent pair between them has a long enough common
    prefix in both orders.
    """
    num_offsets = int(max_offsets.max()) + 1
    padded = np.pad(data, window + 8)
    forward = _compute_ranks_and_lcp(padded, anchors + window + 8, window)
    backward = _compute_ranks_and_lcp(
        padded[::-1].copy(), len(data) - anchors + window + 8, num_offsets
    )
    for offset in range(num_offsets):
        suffix_indices = np.flatnonzero(
            (min_offsets <= offset) & (offset <= max_offsets)
        )
        forward_groups = np.cumsum(forward[1] < window - offset)[
            forward[0][suffix_indices]
        ]
        backward_groups = np.cumsum(backward[1] < offset)[backward[0][suffix_indices]]
        yield offset, suffix_indices, pd.factorize(
            forward_groups * (len(anchors) + 1) + backward_groups
        )[0]


def _compute_ranks_and_lcp(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank by its first ``depth`` bytes, and the longest common prefix (LCP) array."""
    prefixes = sliding_window_view(data, depth + -depth % 8)[starts]
    order = multikey_quicksort(prefixes.view(">u8").astype(np.uint64))
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    return np.argsort(order), np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )


def _hash_prefixes(block: np.ndarray, prefix_len: int) -> np.ndarray:
    """Hash the ``prefix_len`` bytes starting at each position. ``prefix_len`` must be eight times a power of two."""
    hashes = mix64(np.ndarray(len(block) - 7, "<u8", block, strides=1))
    hashed_len = 8
    while hashed_len < prefix_len:
        hashes = (
            hashes[:-hashed_len] * (hashed_len * hashed_len + 1) + hashes[hashed_len:]
        )
        hashed_len *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _collapse_periodic_suffixes(
    suffixes: np.ndarray, block: np.ndarray, window: int
) -> np.ndarray:
    """Collapse consecutive suffixes with identical windows into the first one, and set its repeat extent."""
    _, anchors, min_offsets, max_offsets, _, _ = suffixes
    candidates = np.flatnonzero(np.count_nonzero(np.diff(suffixes), axis=0) == 1)
    if not len(candidates):
        return suffixes
    substrings = sliding_window_view(
        np.pad(block, (0, window)),
        window + (max_offsets - min_offsets)[candidates].max(),
    )
    starts = anchors - max_offsets
    duplicate_indices = (
        candidates[
            (substrings[starts[candidates]] == substrings[starts[candidates + 1]]).all(
                axis=1
            )
        ]
        + 1
    )
    retained_indices = np.delete(np.arange(len(anchors)), duplicate_indices)
    collapsed = suffixes[:, retained_indices]
    collapsed[4] = (
        np.maximum.reduceat(anchors, retained_indices) - anchors[retained_indices]
    )
    return collapsed
