"""Document tokenization with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsmetrics.llm.arrays import to_binary_array
from opsmetrics.llm.corpus import doc_id, text_bytes, sanitize_text
from opsmetrics.llm.tasks import SLICE_BYTES, Columns, map_slices

TOKENIZED_SCHEMA = (
    "doc_id long, source string, text_hash long, doc_tokens long, ids binary"
)
# A word cache is cleared once it exceeds this many entries.
MAX_KNOWN_WORDS = 750_000
WORDS_PER_CALL = 256

# Latin letters, excluding the dotted capital I, which lowercases to more than one code point.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, chain(range(0x80), range(0xC0, 0x250))))
).replace("İ", "")
# Used to check whether a tokenizer ignores case and whitespace, and splits punctuation from words.
_PROBE_TEXT = " It's 12 o'clock,  Señor!\n\tThe END... (naïve) İzmir 東京. the end \r\n"


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``source``, ``text_hash``, the count ``doc_tokens`` and ``ids``.

    Token ids are packed as little-endian uint16, or uint32 if the vocabulary requires it. ``end_id`` is appended, but
    no other special tokens are added. The tokenizer file is read on the driver and broadcast once. Successive tasks in
    a Python worker reuse the same encoder and its word cache.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Tokenizer.from_file(tokenizer_file).to_str(), end_id)
    )

    def encode_slice(batch: pa.RecordBatch) -> Columns:
        ids = encoder.value.encode(batch["text"])
        token_counts = (
            pc.binary_length(ids).to_numpy() // encoder.value.id_type.itemsize
        )
        return batch["doc_id"], batch["source"], batch["text_hash"], token_counts, ids

    columns = (
        doc_id(),
        F.col("source").cast("string"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )
    texts = docs.select(*columns, sanitize_text().alias("text"))
    return map_slices(texts, encode_slice, TOKENIZED_SCHEMA, "text", 4 * SLICE_BYTES)


class Encoder:
    """Encodes texts as packed token ids.

    A lowercasing tokenizer with an end-of-word suffix encodes words independently of context. In that case each
    distinct word is encoded once and cached, which is several times faster. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._arguments = tokenizer_json, end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self._end = self._packed([end_id])
        self._stems, self._tails = _WordEncodingCache(
            self._encode_stems
        ), _WordEncodingCache(self._encode)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self.by_word = bool(suffix) and self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ).equals(self._encode([_PROBE_TEXT]))

    def __reduce__(self) -> tuple:
        return Encoder, self._arguments

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of packed token ids, terminated by ``end_id``."""
        ids = (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode(texts.to_pylist())
        )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _encode(self, texts: list[str]) -> pa.Array:
        return pa.array([self._packed(self._ids(text)) for text in texts], pa.binary())

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts word by word using the caches.

        Each word is split into a stem of letters and a tail of ASCII punctuation. A word that does not fit this pattern
        is encoded entirely as a tail.
        """
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words.flatten())
        unique_words = dict_encoded.dictionary
        stems = pc.ascii_rtrim(unique_words, string.punctuation)
        tails = pc.utf8_ltrim(unique_words, _LETTERS)
        is_splittable = pc.equal(
            pc.binary_join_element_wise(stems, tails, ""), unique_words
        )
        stems = pc.if_else(is_splittable, pc.utf8_lower(stems), "")
        tails = pc.if_else(is_splittable, tails, unique_words)
        parts = self._stems.ids(stems), self._tails.ids(tails)
        ids = pc.binary_join_element_wise(*parts, b"").take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_stems(self, stems: list[str]) -> pa.Array:
        """Encode stems in space-joined batches, then split the ids at end-of-word tokens."""
        lines = (
            " ".join(stems[start : start + WORDS_PER_CALL])
            for start in range(0, len(stems), WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, lines)), self.id_type)
        stem_ids = to_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )
        return (
            stem_ids.cast(pa.binary())
            if len(stem_ids) == len(stems)
            else self._encode(stems)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()


class _WordEncodingCache:
    """Caches packed token ids by word, passing only cache misses to ``encode_fn``."""

    def __init__(self, encode_fn: Callable[[list[str]], pa.Array]):
        self._encode = encode_fn
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def ids(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_KNOWN_WORDS:
            self._words, self._ids = self._words[:1], self._ids[:1]
        num_cached = len(self._words)
        # Dictionary indices are assigned in order of first appearance, so cached words keep their indices.
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        new_ids = self._encode(dict_encoded.dictionary[num_cached:].to_pylist())
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])
