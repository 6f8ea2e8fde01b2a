"""Tests for SentencePiece encoding against the library and a naive BPE reference, and for lossless round trips."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from opsmetrics.llm import pieces, queries
from opsmetrics.llm.merges import is_skipped
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_rows, sample_folder

REPETITIVE_TEXTS = [
    " " * 300,
    "=" * 3000,
    "theinter" * 60,
    "a  b\n\n\tc    d ",
    "ab" * 64 + " " + "ab" * 65,
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.get_tokenizer_path(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def vocabulary(model_file) -> pieces.Vocabulary:
    return pieces.Vocabulary(model_file)


@pytest.fixture(scope="module")
def model(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def encode_texts(
    vocabulary, texts: list[str], dropout: float, key: int = 0
) -> list[list[int]]:
    return vocabulary.encode(
        pa.array(texts, pa.string()), np.full(len(texts), key), dropout
    ).to_pylist()


def reference_bpe_encode(
    model, vocabulary, text: str, dropout: float, key: int
) -> list[int]:
    """Repeatedly apply the highest-scoring merge not skipped by dropout, rescanning all adjacent pairs each time."""
    symbols = list(enumerate(f" {text}".replace(" ", pieces.SPACE_MARKER)))
    while True:
        candidates = []
        for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            if merged_id := model.piece_to_id(left + right):
                rule = vocabulary.rules.pairs.get_loc(
                    model.piece_to_id(left) << 32 | model.piece_to_id(right)
                )
                if not is_skipped(key + offset, rule, dropout):
                    candidates.append((-model.get_score(merged_id), i))
        if not candidates:
            return [model.piece_to_id(piece) for _, piece in symbols]
        i = min(candidates)[1]
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]


def test_encoding_without_dropout_matches_sentencepiece(vocabulary, model):
    texts = [
        "",
        " ",
        "東京 🙂\x00",
        *REPETITIVE_TEXTS,
        *(row["text"] for row in read_sample_rows("documents", "sf0.001")),
    ]
    assert encode_texts(vocabulary, texts, 0.0) == model.encode(texts, num_threads=1)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_bpe_for_short_and_long_runs(
    vocabulary, model, dropout
):
    texts = [
        "the international understanding of tokenization",
        generate_text(1, 40),
        " " * 150,
        "theinter" * 20,
    ]
    assert encode_texts(vocabulary, texts, dropout, 77) == [
        reference_bpe_encode(model, vocabulary, text, dropout, 77) for text in texts
    ]


def test_token_ids_are_independent_of_block_size(vocabulary, monkeypatch):
    texts = pa.array([generate_text(1, 400), "", "ab" * 300 + generate_text(2, 50)])
    keys = np.arange(3)
    single_block_ids = vocabulary.encode(texts, keys, 0.3)
    monkeypatch.setattr("opsmetrics.llm.merges.SYMBOLS_AT_ONCE", 50)
    assert vocabulary.encode(texts, keys, 0.3) == single_block_ids


def test_merge_candidates_are_skipped_at_dropout_rate():
    assert is_skipped(
        np.arange(100_000, dtype=np.uint64), np.full(100_000, 9, np.uint64), 0.1
    ).mean() == pytest.approx(0.1, abs=0.005)


@settings(max_examples=200)
@given(
    texts=st.lists(st.text() | st.text(" ▁ab\n")),
    dropout=st.floats(0, 1),
    key=st.integers(-(2**63), 2**63 - 1),
)
def test_arbitrary_text_round_trips(vocabulary, model, texts, dropout, key):
    encoded = encode_texts(vocabulary, texts, dropout, key)
    assert vocabulary.decode(pa.array(encoded, pa.list_(pa.int32()))).to_pylist() == [
        text.encode() for text in texts
    ]
    assert [model.decode(ids) if ids else "" for ids in encoded] == texts


def test_edge_case_rows_round_trip_and_encoding_is_deterministic_per_seed(
    spark, model_file
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    encoded_df = pieces.encode(docs, model_file)
    assert collect_sorted_rows(pieces.decode(encoded_df, model_file)) == sort_rows(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(
        pieces.encode(docs.coalesce(1), model_file)
    ) == collect_sorted_rows(encoded_df)
    assert collect_sorted_rows(
        pieces.encode(docs.filter("doc_id = 5"), model_file, seed=1)
    ) != collect_sorted_rows(encoded_df.filter("doc_id = 5"))


def test_decode_skips_null_control_and_out_of_range_ids(spark, model_file, model):
    rows = [
        (1, None),
        (2, [model.bos_id(), *model.encode("hi"), None, -4, 99_999]),
        (3, [model.piece_to_id("<0xFF>")]),
    ]
    decoded_df = pieces.decode(
        make_df(spark, "doc_id long, ids array<int>", *rows), model_file
    )
    assert collect_sorted_rows(decoded_df) == [(1, ""), (2, "hi"), (3, "�")]


def test_empty_input_returns_no_token_ids(spark, model_file):
    assert pieces.encode(make_documents_df(spark, []), model_file).isEmpty()


def test_query_output_decodes_to_original_documents(spark):
    result_df = queries.dropout_encodings(spark, sample_folder("sf0.001"))
    assert collect_sorted_rows(
        result_df, "doc_id", "decoded_sha256", "lossless"
    ) == sorted(
        (row["doc_id"], sha256(row["text"].encode()).hexdigest(), True)
        for row in read_sample_rows("documents", "sf0.001")
    )
