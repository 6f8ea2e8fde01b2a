"""Tests that packing emits each token once, fills sequences, and mixes sources like sequential deficit round-robin."""

from __future__ import annotations

import pickle
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from opsmetrics.llm import packing, queries, tokenizing
from opsmetrics.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows, sample_folder, force_shuffle_partitions

MIXED_ROWS = [
    (
        n,
        generate_text(n, 5 + n % 90),
        ("web", "web", "web", "books", "code", None)[n % 6],
    )
    for n in range(240)
]
FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "The",
        "'s",
        "'",
        ".,",
        "É",
        "İ",
        "ǅ",
        "Σ",
        "́",
        "\x1c",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.get_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(request.param))
    encoder = Encoder(tokenizer.to_str(), end_id=1)
    assert encoder.by_word == (request.param == queries.WORD_TOKENIZER)
    return encoder, tokenizer


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_by_sequence(pieces) -> list[list]:
    """Group pieces by sequence and assert that each group is contiguous from offset 0."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequences[piece.sequence_id].append(piece)
    assert list(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        assert [piece.offset for piece in sequence] == [
            0,
            *accumulate(piece.length for piece in sequence[:-1]),
        ]
    return list(sequences.values())


def tokens_by_source(pieces) -> Counter:
    return sum((Counter({piece.source: piece.length}) for piece in pieces), Counter())


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(
            FRAGMENTS | st.characters(max_codepoint=0x24F) | st.text(max_size=3)
        ).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    packed_ids = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in packed_ids] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_unpickled_encoder_matches_reference_after_cache_eviction(
    encoders, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_WORDS", 20)
    encoder = pickle.loads(pickle.dumps(encoders[0]))
    tokenizer = encoders[1]
    latin_text = " ".join(
        f"{char} a{char}b, {char}{char}!" for char in map(chr, range(0x250))
    )
    for text in (
        generate_text(1, 15),
        generate_text(1, 60),
        generate_text(1, 90),
        latin_text,
        "",
    ):
        assert np.frombuffer(
            encoder.encode(pa.array([text]))[0].as_py(), "<u2"
        ).tolist() == reference_token_ids(tokenizer, text)


def test_schedule_matches_sequential_deficit_round_robin():
    sizes, window = [7001, 1999, 13, 1], 64
    deficits = [Fraction(0)] * 4
    served = [0] * 4
    expected = []
    while served != sizes:
        for queue, size in enumerate(sizes):
            deficits[queue] += Fraction(window * size, sum(sizes))
            allocated = min(int(deficits[queue]), size - served[queue])
            deficits[queue] -= allocated
            served[queue] += allocated
        expected.append(list(served))
    schedule = packing.DeficitRoundRobin(
        np.array(sizes), np.array(sizes, float), window
    )
    assert schedule.served(np.arange(1, len(expected) + 1)).tolist() == expected


@pytest.mark.parametrize(
    "options",
    [{}, {"max_queues": 1}, {"weights": {"web": 0.9, "absent": 0.05}}],
    ids=str,
)
def test_edge_case_tokens_are_packed_exactly_once_into_full_sequences(
    spark, tokenizer_file, options
):
    sequences = group_by_sequence(
        packing.pack_documents(
            make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_file, 256, **options
        ).collect()
    )
    assert {sum(piece.length for piece in sequence) for sequence in sequences[:-1]} == {
        256
    }
    pending_ids = defaultdict(list)
    completed_docs = []
    for piece in (piece for sequence in sequences for piece in sequence):
        ids = pending_ids[piece.source]
        assert piece.start == len(ids)
        ids += np.frombuffer(piece.ids, "<u4").tolist()
        if len(ids) == piece.doc_tokens:
            completed_docs.append((piece.doc_id, pending_ids.pop(piece.source)))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert sort_rows(completed_docs) == sort_rows(
        (doc_id, reference_token_ids(tokenizer, text))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_sequence_source_mix_matches_corpus_regardless_of_partitioning(
    spark, tokenizer_file
):
    pieces = packing.pack_documents(
        make_documents_df(spark, MIXED_ROWS), tokenizer_file, 200
    ).collect()
    totals = tokens_by_source(pieces)
    for sequence in group_by_sequence(pieces)[:-1]:
        mixture = tokens_by_source(sequence)
        assert all(
            abs(mixture[source] - 200 * tokens / totals.total()) < len(totals)
            for source, tokens in totals.items()
        )
    with force_shuffle_partitions(spark, 7):
        assert collect_sorted_rows(
            packing.pack_documents(
                make_documents_df(spark, MIXED_ROWS).repartition(2), tokenizer_file, 200
            )
        ) == sort_rows(map(tuple, pieces))


def test_source_mix_follows_weights_and_renormalizes_when_source_is_exhausted(
    spark, tokenizer_file
):
    weights = {"code": 0.5, "books": 0.2, "web": 0.2, None: 0.1}
    pieces = packing.pack_documents(
        make_documents_df(spark, MIXED_ROWS), tokenizer_file, 200, weights=weights
    ).collect()
    mixtures = list(map(tokens_by_source, group_by_sequence(pieces)))
    stable_mixtures = [
        mixture
        for mixture, next_mixture in zip(mixtures, mixtures[1:])
        if mixture.keys() == next_mixture.keys()
    ]
    assert {len(mixture) for mixture in stable_mixtures} == {1, 2, 3, 4}
    for mixture in stable_mixtures:
        assert all(
            abs(
                mixture[source] - 200 * weights[source] / sum(map(weights.get, mixture))
            )
            <= 4
            for source in mixture
        )


@pytest.mark.parametrize(
    "weights", [{"web": 0}, {"web": 0.8, "code": 0.8}, {"web": 1}], ids=str
)
def test_rejects_weights_that_starve_a_source(spark, tokenizer_file, weights):
    with pytest.raises(ValueError, match="eights"):
        packing.pack_documents(
            make_documents_df(spark, MIXED_ROWS[:6]), tokenizer_file, weights=weights
        )


def test_assembled_sequences_are_padded_to_window_size(spark, tokenizer_file):
    pieces = packing.pack_documents(
        make_documents_df(spark, [(1, "a b c d e", "web")]), tokenizer_file, window=4
    )
    sequences = collect_sorted_rows(
        packing.assemble_sequences(pieces, window=4, pad_id=7),
        "sequence_id",
        "tokens",
        "ids",
    )
    ids = np.array(
        [*reference_token_ids(Tokenizer.from_file(tokenizer_file), "a b c d e"), 7, 7],
        "<u4",
    ).tobytes()
    assert sequences == [(0, 4, ids[:16]), (1, 2, ids[16:])]


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert packing.pack_documents(
        make_documents_df(spark, []), tokenizer_file
    ).isEmpty()


def test_query_checksums_match_reference_token_ids(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(tokenizer, row["text"])
        for row in read_sample_rows("documents", "sf0.001")
    }
    pieces = queries.packed_pieces(spark, sample_folder("sf0.001")).collect()
    assert len(group_by_sequence(pieces)) == -(
        -sum(map(len, ids_by_doc.values())) // 2048
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
