"""SentencePiece encoding with seeded BPE-dropout, and decoding.

Dropout exposes a model to many segmentations of the same words. Here it uses a hash of the seed, document and position
instead of a random generator. A seed per epoch gives new segmentations, while results stay deterministic across task
retries and repartitioning. Without dropout the ids match the ``sentencepiece`` library, except that a literal U+2581
uses byte fallback, since it would otherwise decode to a space.
"""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from opsmetrics.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges
from opsmetrics.llm.corpus import doc_id, sanitize_text
from opsmetrics.llm.merges import TOMBSTONE, MergeRules
from opsmetrics.llm.tasks import SLICE_BYTES, Columns, map_slices, map_partitions
from opsmetrics.llm.words import to_code_points

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# Used to check that a model merges by rank, does not normalise text, adds a leading space and uses byte fallback.
_PROBE_TEXT = "Unbelievably,  the ﬁrst 1024 tokenizers\n\tdisagreed: naïve \U0001f9ff. "


def encode(
    docs: DataFrame,
    model_file: str,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Encode each document to a row of ``doc_id`` and piece ``ids``, skipping merges with probability ``dropout``.

    With ``verify``, also decode the ids, adding the ``decoded`` text and a ``lossless`` round-trip flag.

    Null or empty texts produce no ids, and long texts are not truncated. Null ids are kept, and duplicate rows get the
    same ids. Empty input produces no rows, and other columns are ignored. No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1.")
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def encode_slice(batch: pa.RecordBatch) -> Columns:
        ids = vocabulary.value.encode(batch["text"], batch["key"].to_numpy(), dropout)
        if not verify:
            return batch["doc_id"], ids
        decoded = vocabulary.value.decode(ids)
        return (
            batch["doc_id"],
            ids,
            decoded,
            pc.equal(decoded, batch["text"].cast(pa.binary())),
        )

    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    keyed = texts.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text"))
    ddl = "doc_id long, ids array<int>" + (
        ", decoded string, lossless boolean" if verify else ""
    )
    return map_slices(keyed, encode_slice, ddl, "text", SLICE_BYTES // 4)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null lists, null ids, control pieces and out-of-vocabulary ids decode to empty text. Byte pieces that do not form
    valid UTF-8 become U+FFFD.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    decoded = map_partitions(
        encoded.select(doc_id(), F.col("ids").cast("array<int>")),
        lambda batches: (
            (batch["doc_id"], vocabulary.value.decode(batch["ids"]))
            for batch in batches
        ),
        "doc_id long, text binary",
    )
    return decoded.withColumn("text", sanitize_text())


class Vocabulary:
    """The pieces and merge rules of a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self._size = model.vocab_size()
        self._byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            i
            for i in range(self._size)
            if not any(check(i) for check in special_checks)
        )
        pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        piece_bytes = {piece_id: piece.encode() for piece, piece_id in pieces.items()}
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(self._size + 1)],
            pa.binary(),
        )

        # A character without a piece gets an out-of-vocabulary symbol, and falls back to bytes unless it is merged.
        self._symbol_of = np.arange(sys.maxunicode + 1, dtype=np.int32) + self._size
        symbols = {
            char: self._size + ord(char) for piece in pieces for char in piece
        } | pieces
        chars = [piece for piece in pieces if len(piece) == 1]
        self._symbol_of[[ord(char) for char in chars]] = [
            pieces[char] for char in chars
        ]
        bigrams = {
            symbols[left] << 32 | symbols[right]
            for piece in pieces
            for left, right in pairwise(piece)
        }
        self._neighbours = pd.Index(sorted(bigrams))
        rules = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        merged_ids = list(rules.values())
        ranks = np.unique(
            np.negative(model.get_score(merged_ids)), return_inverse=True
        )[1]
        self.rules = MergeRules(pd.Index(list(rules)), np.array(merged_ids), ranks)
        if self.encode(
            pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), 0.0
        ).to_pylist() != [model.encode(_PROBE_TEXT)]:
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback that leaves text as it is."
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text to a list of ids. The dropout key at position ``n`` is the text's key plus ``n``."""
        code_points, offsets = to_code_points(texts)
        symbols = self._symbol_of.take(code_points).astype(np.int64)
        # No merge can span two characters that are never adjacent in any piece.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        self.rules.merge(
            symbols,
            np.flatnonzero(is_boundary),
            concat_ranges(keys, np.diff(offsets)).view(np.uint64),
            dropout,
        )
        symbols[offsets[:-1][np.diff(offsets) == 1]] = TOMBSTONE

        positions = np.flatnonzero(symbols != TOMBSTONE)
        is_unknown = symbols[positions] >= self._size
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in code_points[positions[is_unknown]].tolist()
        ]
        counts = np.ones(len(positions), np.int64)
        counts[is_unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(symbols[positions].astype(np.int32), counts)
        ids[ids >= self._size] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return to_list_array(
            ids, lengths_to_offsets(counts)[np.searchsorted(positions, offsets)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        flat_ids = ids.flatten().fill_null(self._size).to_numpy()
        piece_bytes = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size)
        )
        texts = pc.binary_join(
            to_list_array(
                piece_bytes,
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
