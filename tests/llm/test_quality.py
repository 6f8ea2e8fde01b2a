"""Tests for importance resampling: n-gram counts, the sampling distribution, and filtering of held-out documents."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opsmetrics.llm import quality, queries
from opsmetrics.llm.corpus import read_corpus_table
from opsmetrics.llm.words import Tokens
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows, sample_folder


def test_token_offsets_are_correct_and_hashes_ignore_case_and_position():
    tokens = Tokens(pa.array(["🙂 Été, été!!", "", "हिन्दी étés"]), with_symbols=True)
    assert list(zip(tokens.texts, tokens.starts, tokens.lengths)) == [
        (0, 0, 1),
        (0, 2, 3),
        (0, 5, 1),
        (0, 7, 3),
        (0, 10, 2),
        (2, 0, 6),
        (2, 7, 4),
    ]
    assert tokens.hashes()[1] == tokens.hashes()[3] == tokens.hashes(prefix=3)[6]
    assert len(set(tokens.hashes())) == 6


def test_log_weight_is_log_likelihood_ratio_of_target_to_raw_model(spark):
    rows = [
        (n, generate_text(n, 30).upper() if n % 4 == 0 else generate_text(n, 30))
        for n in range(40)
    ]
    docs = make_documents_df(spark, rows)
    raw_counts, target_counts, doc_counts = (
        quality.count_ngrams(docs.filter(condition), 8)
        for condition in ("true", "doc_id % 4 = 1", "doc_id = 8")
    )
    assert raw_counts.sum() == 3 * 30 * 40
    expected = doc_counts @ np.log(
        (target_counts + 1) / (raw_counts * target_counts.sum() / raw_counts.sum() + 1)
    )
    scores_df = quality.ImportanceResampler(
        docs, docs.filter("doc_id % 4 = 1"), bucket_bits=8, smoothing=1
    ).scores
    assert scores_df.filter("doc_id = 8").first().log_weight == pytest.approx(expected)
    assert expected < 0


def test_documents_are_sampled_in_proportion_to_weights(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'heads', 'tails') AS text"
    )
    resampler = quality.ImportanceResampler(docs, docs.filter("doc_id % 4 < 3"))
    weights = np.exp(
        [
            resampler.scores.filter(F.col("doc_id") == n).first().log_weight
            for n in (0, 1)
        ]
    )
    sample_counts = dict(resampler.sample(1000).groupBy("text").count().collect())
    assert sample_counts["heads"] + sample_counts["tails"] == 1000
    assert weights[0] / weights.sum() == pytest.approx(0.8, abs=0.01)
    assert sample_counts["heads"] == pytest.approx(800, abs=45)


def test_kth_largest_is_exact_with_ties(spark):
    rng = Random(0)
    values = [rng.choice([0.5, rng.random(), rng.random()]) for _ in range(6000)]
    df = make_df(spark, "v double", *zip(values))
    sorted_values = [math.inf, *sorted(values, reverse=True), -math.inf]
    for k in (0, 1, 777, 3000, 5999, 6001):
        assert quality.kth_largest(df, "v", k) == sorted_values[k]


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark):
    docs, labels_df = (
        read_corpus_table(spark, sample_folder("sf0.01"), table)
        for table in ("documents", "labels")
    )
    resampler, sample_size = quality.fit_resampler_from_labels(
        docs, labels_df.filter("doc_id % 2 = 0")
    )
    held_out_df = resampler.report(sample_size).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.2


def test_sample_contains_full_rows_marked_kept_in_report(spark):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (9, "BUY NOW !!! " * 500)])
    labels_df = make_df(spark, "doc_id long, quality int", (-8, 1), (9, 0), (1, None))
    resampler, sample_size = quality.fit_resampler_from_labels(docs, labels_df)
    report_df = resampler.report(sample_size)
    sample_df = resampler.sample(sample_size)
    assert sample_df.dtypes == docs.dtypes and report_df.count() == docs.count()
    assert collect_sorted_rows(sample_df, "doc_id") == collect_sorted_rows(
        report_df.filter("kept"), "doc_id"
    )
    assert collect_sorted_rows(
        report_df.filter("doc_id IN (-8, 9)"), "doc_id", "kept"
    ) == [(-8, True), (9, False)]
    assert collect_sorted_rows(
        report_df.filter("doc_id IN (1, 2, 3)").select("log_weight").distinct()
    ) == [(0,)]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:-1]], ids=["no documents", "odd documents"]
)
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    resampler, sample_size = quality.fit_resampler_from_labels(
        make_documents_df(spark, rows), make_df(spark, "doc_id long, quality int")
    )
    assert resampler.sample(sample_size).count() == len(rows)


def test_query_reports_on_every_document(spark):
    report = queries.quality_sample(spark, sample_folder("sf0.001")).collect()
    assert len(report) == 200
    assert min(row.sampling_key for row in report if row.kept) > max(
        row.sampling_key for row in report if not row.kept
    )
