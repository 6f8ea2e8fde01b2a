"""Byte-pair encoding (BPE) merges with deterministic, hash-based BPE-dropout (Provilkov et al., 2020).

A priority queue holds every adjacent symbol pair that matches a merge rule, ordered by rank and then by position.
A candidate is skipped if the hash of its position key and rule falls below the dropout rate. A skipped pair is never
reconsidered, but its symbols may still merge with their other neighbours.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from opsmetrics.llm.arrays import batch_by_size

# Marks a position whose symbol was merged into an earlier one.
TOMBSTONE = -1
# Longer runs are merged individually with a heap; the vectorized path would take quadratic time.
MAX_VECTORIZED_LENGTH = 128
# Runs are merged in blocks to keep the priority queue small for very long texts.
SYMBOLS_AT_ONCE = 1 << 17
_NO_CANDIDATE = np.iinfo(np.int64).max
_MASK = (1 << 64) - 1


def is_skipped(key, rule, dropout: float):
    """Return whether dropout skips ``rule`` for a position ``key``. Accepts integers or unsigned integer arrays."""
    # The multipliers come from SplitMix64.
    state = (key + rule * 0x9E3779B97F4A7C15) & _MASK
    state = ((state ^ state >> 30) * 0xBF58476D1CE4E5B9) & _MASK
    state = ((state ^ state >> 27) * 0x94D049BB133111EB) & _MASK
    return state >> 32 < round(dropout * (1 << 32))


@dataclass(frozen=True)
class MergeRules:
    """Rule ``n`` merges the symbols ``pairs[n]`` (``left << 32 | right``) into ``products[n]`` at rank ``ranks[n]``."""

    pairs: pd.Index
    products: np.ndarray
    ranks: np.ndarray

    def merge(
        self,
        symbols: np.ndarray,
        run_offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge ``symbols`` in place without crossing run boundaries. ``keys`` holds one dropout key per position."""
        for runs in batch_by_size(np.diff(run_offsets), SYMBOLS_AT_ONCE):
            offsets = run_offsets[runs.start : runs.stop + 1]
            block = slice(offsets[0], offsets[-1])
            self._merge_block(
                symbols[block], offsets - offsets[0], keys[block], dropout
            )

    def _merge_block(
        self,
        symbols: np.ndarray,
        run_offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        runs = np.column_stack([run_offsets[:-1], run_offsets[1:]])
        is_long = np.diff(run_offsets) > MAX_VECTORIZED_LENGTH
        has_next = np.ones(len(symbols), bool)
        has_next[run_offsets[1:] - 1] = False
        for start, end in runs[is_long]:
            symbols[start:end] = self._merge_run(
                symbols[start:end].tolist(), keys[start:end].tolist(), dropout
            )
            has_next[start:end] = False
        self._merge_side_by_side(
            symbols, runs[~is_long], np.flatnonzero(has_next), keys, dropout
        )

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        runs: np.ndarray,
        candidates: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge all runs in vectorized steps, applying each run's best remaining candidate per step."""
        next_idx = np.arange(1, len(symbols) + 1)
        prev_idx = np.arange(-1, len(symbols))
        priorities = np.full(len(symbols) + 1, _NO_CANDIDATE)
        merged_ids = np.empty_like(symbols)
        while len(runs):
            rules = self.pairs.get_indexer(
                symbols[candidates] << 32 | symbols[next_idx[candidates]]
            )
            priorities[candidates] = _NO_CANDIDATE
            eligible = np.flatnonzero(
                (rules >= 0)
                & ~is_skipped(keys[candidates], rules.view(np.uint64), dropout)
            )
            candidates = candidates[eligible]
            rules = rules[eligible]
            priorities[candidates], merged_ids[candidates] = (
                self.ranks[rules] << 32 | candidates,
                self.products[rules],
            )

            best = np.minimum.reduceat(priorities[: runs[-1, 1] + 1], runs.ravel())[::2]
            active = np.flatnonzero(best != _NO_CANDIDATE)
            runs = runs.take(active, axis=0)
            left = best[active] & 0xFFFFFFFF
            right = next_idx[left]
            symbols[left], symbols[right] = merged_ids[left], TOMBSTONE
            priorities[left] = priorities[right] = _NO_CANDIDATE
            next_idx[left] = successor = next_idx[right]
            prev_idx[successor] = left
            candidates = np.concatenate(
                [prev_idx[left[left > runs[:, 0]]], left[successor < runs[:, 1]]]
            )

    def _merge_run(
        self, symbols: list[int], keys: list[int], dropout: float
    ) -> list[int]:
        end = len(symbols)
        next_idx = list(range(1, end + 1))
        prev_idx = list(range(-1, end))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair(left: int) -> int | None:
            return (
                symbols[left] << 32 | symbols[next_idx[left]]
                if left >= 0 and next_idx[left] < end
                else None
            )

        def push_candidate(left: int) -> None:
            if (pair := get_pair(left)) in self._by_pair:
                rule, rank, merged_id = self._by_pair[pair]
                if not is_skipped(keys[left], rule, dropout):
                    heapq.heappush(heap, (rank, left, pair, merged_id))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            if get_pair(left) == pair:
                right = next_idx[left]
                symbols[left], symbols[right] = merged_id, TOMBSTONE
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int, int]]:
        return dict(
            zip(
                self.pairs.tolist(),
                zip(
                    range(len(self.pairs)), self.ranks.tolist(), self.products.tolist()
                ),
            )
        )
