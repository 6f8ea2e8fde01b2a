"""Tests for CRF marginals against brute-force enumeration, and toxicity scoring on held-out documents."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsmetrics.llm import queries, toxicity
from opsmetrics.llm.corpus import read_corpus_table
from opsmetrics.llm.crf import ChainCrf, TokenSequences, fit_crf
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows, sample_folder

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used only in tests.
INSULTS = ("grubwit", "Snarfling", "blörk")


def make_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 20)} {INSULTS[seed % 3]} {generate_text(-seed - 1000, 20)} {INSULTS[seed // 3 % 3]}."


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 42))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (1, 0),
        (2, 1),
        (5, 0),
        (5, 0),
        (4, None),
        (None, 1),
    ]
    return toxicity.fit_toxicity(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, LABELS_SCHEMA, *labels),
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 9, 4]
    crf = ChainCrf(
        np.arange(1, 6, dtype=np.uint64), rng.normal(0, 2, 5), rng.normal(0, 2, 2)
    )
    sequences = [rng.integers(5, size=length) for length in lengths]
    expected = []
    for token_ids in sequences:
        tag_sequences = np.array(list(product((0, 1), repeat=len(token_ids))))
        prev_tags = np.pad(tag_sequences, ((0, 0), (1, 0)))[:, :-1]
        potentials = np.exp(
            tag_sequences @ crf.weights[token_ids]
            + (tag_sequences * crf.transitions[prev_tags]).sum(axis=1)
        )
        expected += list(potentials @ tag_sequences / potentials.sum())
    is_sequence_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    assert crf.marginals(
        TokenSequences(
            crf.features[:, None], np.concatenate(sequences), is_sequence_start
        )
    ) == pytest.approx(expected)


def test_crf_learns_context_dependent_tags():
    features = np.array([[1], [2], [3]], np.uint64)
    token_ids = np.tile([0] * 9 + [1, 2] + [0] * 9 + [2], 60)
    tags = (token_ids == 1) | (np.roll(token_ids, 1) == 1)
    sequences = TokenSequences(features, token_ids, np.arange(len(token_ids)) % 21 == 0)
    assert fit_crf(sequences, tags).marginals(sequences) == pytest.approx(
        tags.astype(float), abs=0.05
    )


def test_detects_toxic_span_offsets_including_at_end_of_long_text(spark, model):
    texts = [
        f"🙂 {make_toxic_text(1001)}",
        f"{generate_text(1, 200_000)} GRUBWIT, ka blörk",
        generate_text(2, 200_000),
    ]
    scored_rows = (
        toxicity.score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    span_texts = [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(texts, scored_rows)
    ]
    assert span_texts == [["blörk", "grubwit"], ["GRUBWIT", "blörk"], []]
    assert [row.score >= 0.7 for row in scored_rows] == [True, True, False]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored_rows = toxicity.score_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.1 and not row.spans for row in scored_rows
    )
    assert (
        toxicity.score_toxicity(make_documents_df(spark, [(1, None)]), model)
        .first()
        .score
        < 0.1
    )
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_learns_whole_phrases_from_annotated_spans(spark):
    rows = [
        (
            n,
            (
                f"utter grubwit {generate_text(n, 20)}"
                if n % 2
                else f"{generate_text(n, 20)} utter calm"
            ),
        )
        for n in range(80)
    ]
    annotations = [(n, n % 2, [{"start": 0, "end": 13}] * (n % 2)) for n in range(80)]
    labels_df = make_df(
        spark,
        f"{LABELS_SCHEMA}, marks array<struct<start: int, end: int>>",
        *annotations,
    )
    model = toxicity.fit_toxicity(
        make_documents_df(spark, rows), labels_df, span_column="marks"
    )
    [scored_row] = toxicity.score_toxicity(
        make_documents_df(spark, [(1, "utter calm, you utter grubwit ka")]), model
    ).collect()
    assert [(span.start, span.end) for span in scored_row.spans] == [(16, 29)]


@pytest.mark.parametrize("labels", [[], [(5, 0)], [(1, 0), (2, 0)]], ids=str)
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:-1])
    scored_rows = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, *labels))
    ).collect()
    assert all(row.score <= 0.5 and not row.spans for row in scored_rows)


def test_query_recall_and_false_positive_rate_on_held_out_documents(spark):
    folder = sample_folder("sf0.1")
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_df = held_out_df.join(read_corpus_table(spark, folder, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.88 and positive_rate_by_label[0] < 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    folder = sample_folder("sf0.01")
    scores_df = queries.toxicity_scores(spark, folder)
    labels_df = read_corpus_table(spark, folder, "labels").join(
        scores_df.select("doc_id", "held_out"), "doc_id"
    )
    labels_df.withColumn(
        "toxic", F.expr("IF(held_out, 1 - toxic, toxic)")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert collect_sorted_rows(rescored_df, "doc_id", "score") == collect_sorted_rows(
        scores_df, "doc_id", "score"
    )
