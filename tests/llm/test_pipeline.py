"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from opsmetrics.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from opsmetrics.session import snapshot
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_rows, sample_folder


def write_corpus(spark, folder, rows, labels) -> str:
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id long, quality int", *labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 600) for n in range(30)}
    # The email address is synthetic.
    injected_texts = {
        50: clean_texts[1],
        51: f"{clean_texts[2]} ka",
        52: f"{generate_text(52, 600)} jo@example.org",
    }
    low_quality_texts = {
        n: generate_text(n, 300).upper().replace(" ", "!! ") for n in range(60, 66)
    }
    labels = [(n, 1) for n in range(10)] + [(60, 0), (61, 0)]
    folder = write_corpus(
        spark,
        tmp_path,
        (clean_texts | injected_texts | low_quality_texts).items(),
        labels,
    )

    docs = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids = {*clean_texts, *injected_texts, *low_quality_texts}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality_texts), {1}, {51}, set()]
    ):
        docs, expected_ids = (
            snapshot(stage(spark, docs, folder)),
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == source_df.dtypes and collect_sorted_rows(
            docs, "doc_id"
        ) == sorted(zip(expected_ids))
    texts = dict(collect_sorted_rows(docs, "doc_id", "text"))
    assert texts == {
        n: (clean_texts | injected_texts)[n].replace("jo@example.org", "[EMAIL]")
        for n in expected_ids
    }
    assert docs.filter("n_chars != length(text)").isEmpty()

    pieces = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, folder), "doc_id", "start", "ids"
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected_tokens = [
        token for text in texts.values() for token in [*tokenizer.encode(text).ids, 1]
    ]
    assert (
        np.frombuffer(b"".join(piece[2] for piece in pieces), "<u4").tolist()
        == expected_tokens
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [(EDGE_CASE_ROWS, [None, -8, 2, 4, 5, 5]), ([], [])],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows, packed):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert collect_sorted_rows(pieces.filter("start = 0"), "doc_id") == list(
        zip(packed)
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    folder = sample_folder("sf0.001")
    output_dir = str(tmp_path / "stages")
    stage_calls = []

    def keep_long_docs(spark, docs, sf_dir):
        stage_calls.append("long")
        return docs.filter("n_chars > 500")

    def fail_once(spark, docs, sf_dir):
        stage_calls.append("shaky")
        return docs.selectExpr(
            "raise_error('made-up fault')::long AS doc_id"
            if len(stage_calls) == 2
            else "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("long", keep_long_docs), ("shaky", fail_once)]
    )
    with pytest.raises(PySparkException, match="made-up fault"):
        corpus_pipeline.run_resumably(spark, folder, output_dir)
    expected = sorted(
        (row["doc_id"],)
        for row in read_sample_rows("documents", "sf0.001")
        if row["n_chars"] > 500
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                corpus_pipeline.run_resumably(spark, folder, output_dir)
            )
            == expected
        )
    assert stage_calls == ["long", "shaky", "shaky"]
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run_resumably(spark, sample_folder("sf0.01"), output_dir)
