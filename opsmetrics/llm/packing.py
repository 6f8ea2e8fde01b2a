"""Pack documents into training sequences that all have the same mixture of sources.

Each source is a queue of tokens, and the queues are scheduled by deficit round-robin. In every round a queue is
credited its quantum (its share of one sequence) and emits as many whole tokens as its credit allows; the fractional
remainder is its deficit and carries over. The output stream is split into sequences, so only the last can be partial.

Because documents can be split anywhere, a queue's cumulative output is exactly the floor of its cumulative credit. Any
task can therefore compute the deficits at the start of a round and continue from another partition without waiting
for it. The result matches a single sequential pass, regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    lengths_to_parent_indices,
    concat_ranges,
)
from opsmetrics.llm.corpus import get_shuffle_partitions
from opsmetrics.llm.tasks import Columns, map_slices
from opsmetrics.llm.tokenizing import tokenize
from opsmetrics.session import snapshot

PIECE_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Queues are sorted in blocks of at most about this many tokens, so that a large source is spread over many tasks.
BLOCK_TOKENS = 1 << 24


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin over queues with the given ``sizes`` in tokens and positive ``weights``.

    The quanta of a round sum to ``window``. An exhausted queue's quantum is redistributed to the others by weight.
    """

    sizes: np.ndarray
    weights: np.ndarray
    window: int

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative tokens served (credit minus deficit) per round count (row) and queue (column)."""
        totals, credits = self._dry_points()
        queue_credits = (
            np.interp(rounds * self.window, totals, credits)[:, None] * self.weights
        )
        queue_credits[rounds * self.window >= totals[-1]] = np.inf
        return np.minimum(queue_credits, self.sizes).astype(np.int64)

    def round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the round that serves the token at each queue position. May be off by one due to rounding."""
        totals, credits = self._dry_points()
        return (
            np.interp((positions + 1) / self.weights[queues], credits, totals)
            // self.window
        ).astype(np.int64)

    def turns(
        self, queues: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each turn's start and end positions in its queue, and the tokens other queues emitted before it."""
        unique_rounds, round_idx = np.unique(rounds, return_inverse=True)
        before = self.served(unique_rounds)
        after = self.served(unique_rounds + 1)
        other_tokens = (
            before.sum(axis=1, keepdims=True)
            + np.cumsum(after - before, axis=1)
            - after
        )
        return (
            before[round_idx, queues],
            after[round_idx, queues],
            other_tokens[round_idx, queues],
        )

    def _dry_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the total tokens served and credit per unit weight, at the start and whenever a queue is exhausted."""
        credits = np.unique(np.append(self.sizes / self.weights, 0))
        totals = np.minimum(credits[:-1, None] * self.weights, self.sizes).sum(axis=1)
        return np.append(totals, self.sizes.sum()), credits


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Pack every token of ``docs`` (``doc_id``, ``text``, ``source``) into sequences of ``window`` tokens.

    Returns one row per piece of a document: ``start`` and ``length`` within its ``doc_tokens``, its ``sequence_id``
    and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers.

    ``weights`` maps sources to target shares; the remaining share is split among the other sources by size. By default
    every sequence therefore matches the corpus mixture, and no queue is exhausted early. Sources in ``weights`` and
    the ``max_queues`` largest other sources each get a queue; the rest share one. ``seed`` shuffles each queue.

    Every document ends with ``end_id``, the only token of a null or empty text. Long texts span multiple sequences.
    Null sources and ids are treated as regular values, and duplicate rows are not deduplicated. Empty input produces
    no rows, and other columns are ignored.
    """
    weights = dict(weights or {})
    if min(weights.values(), default=1) <= 0 or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("Weights must be positive and add up to at most 1.")
    tokenized = snapshot(tokenize(docs, tokenizer_file, end_id))
    sources, schedule = _plan_queues(tokenized, weights, max_queues, window)
    queue = F.coalesce(
        *(F.when(F.col("source").eqNullSafe(s), i) for i, s in enumerate(sources)),
        F.lit(len(sources)),
    )
    num_blocks = max(
        4 * get_shuffle_partitions(docs),
        math.ceil(schedule.sizes.max(initial=0) / BLOCK_TOKENS),
    )
    with_positions = _with_queue_positions(
        tokenized.withColumn("queue", queue), num_blocks, seed
    )
    return map_slices(
        with_positions,
        partial(_split_into_pieces, schedule=schedule),
        PIECE_SCHEMA,
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Group ``pack_documents`` output by sequence: ``ids`` padded to ``window``, ``tokens`` and ``piece_offsets``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _plan_queues(
    tokenized: DataFrame, weights: dict, max_queues: int, window: int
) -> tuple[list, DeficitRoundRobin]:
    """Return the sources with a dedicated queue, and the schedule. Any remaining sources share one extra queue."""
    source = F.col("source")
    has_weight = F.coalesce(
        source.isin([name for name in weights if name is not None]), F.lit(False)
    )
    has_weight |= source.isNull() & F.lit(None in weights)
    by_source = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    dedicated = by_source.orderBy(has_weight.desc(), F.desc("tokens"), source).take(
        len(weights) + max_queues
    )
    total = tokenized.agg(F.sum("doc_tokens")).first()[0] or 0
    queues = [(row.tokens, weights.get(row.source)) for row in dedicated]
    if pooled_tokens := total - sum(size for size, _ in queues):
        queues.append((pooled_tokens, None))
    other_share = 1 - sum(weights.values())
    other_tokens = sum(size for size, weight in queues if weight is None)
    if other_tokens and other_share < 1e-9:
        raise ValueError(
            "The weights leave no share for the sources that they do not name."
        )
    shares = [
        weight * total if weight else size * (other_share * total / other_tokens)
        for size, weight in queues
    ]
    sizes = np.array([size for size, _ in queues], np.int64)
    return [row.source for row in dedicated], DeficitRoundRobin(
        sizes, np.array(shares), window
    )


def _with_queue_positions(df: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Add each document's ``position``, its token offset within its queue, using a two-level prefix sum."""
    hashed = df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
    hashed = hashed.withColumn(
        "block", F.shiftright("draw", 64 - num_blocks.bit_length())
    )
    frame = (Window.unboundedPreceding, Window.currentRow)
    queue_window = Window.partitionBy("queue").orderBy("block").rowsBetween(*frame)
    block_window = (
        Window.partitionBy("queue", "block")
        .orderBy("draw", "doc_id", "source")
        .rowsBetween(*frame)
    )
    block_starts = (
        hashed.groupBy("queue", "block")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select(
            "queue",
            "block",
            (F.sum("tokens").over(queue_window) - F.col("tokens")).alias("block_start"),
        )
    )
    with_offsets = hashed.withColumn(
        "ahead", F.sum("doc_tokens").over(block_window) - F.col("doc_tokens")
    )
    return with_offsets.join(block_starts, ["queue", "block"]).select(
        "doc_id",
        "source",
        "doc_tokens",
        "ids",
        "queue",
        (F.col("block_start") + F.col("ahead")).alias("position"),
    )


def _split_into_pieces(docs: pa.RecordBatch, schedule: DeficitRoundRobin) -> Columns:
    """Split documents at round-robin turn boundaries, then at sequence boundaries."""
    queues, positions, sizes = (
        docs[name].to_numpy() for name in ("queue", "position", "doc_tokens")
    )
    first_rounds = np.maximum(schedule.round_of(queues, positions) - 1, 0)
    round_counts = schedule.round_of(queues, positions + sizes - 1) + 2 - first_rounds
    doc_idx = lengths_to_parent_indices(round_counts)
    turn_starts, turn_ends, other_tokens = schedule.turns(
        queues[doc_idx], concat_ranges(first_rounds, round_counts)
    )
    # From here on, positions are offsets into the global token stream.
    origins = positions[doc_idx] + other_tokens
    starts = np.maximum(turn_starts + other_tokens, origins)
    ends = np.minimum(turn_ends + other_tokens, origins + sizes[doc_idx])

    window = schedule.window
    sequence_counts = np.where(
        starts < ends, (ends - 1) // window - starts // window + 1, 0
    )
    turn_idx = lengths_to_parent_indices(sequence_counts)
    seq_ids = concat_ranges(starts // window, sequence_counts)
    starts = np.maximum(starts[turn_idx], seq_ids * window)
    ends = np.minimum(ends[turn_idx], (seq_ids + 1) * window)
    doc_idx = doc_idx[turn_idx]
    lengths = ends - starts

    id_bytes, _ = flatten_bytes(docs["ids"])
    ids = to_binary_array(
        id_bytes.view(f"<u{len(id_bytes) // sizes.sum()}").astype("<u4"),
        lengths_to_offsets(lengths),
    )
    doc_columns = docs["doc_id"].take(doc_idx), docs["source"].take(doc_idx)
    return (
        *doc_columns,
        starts - origins[turn_idx],
        lengths,
        sizes[doc_idx],
        seq_ids,
        starts % window,
        ids,
    )
