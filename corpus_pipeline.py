"""Build packed training sequences from raw documents: filter by quality, deduplicate, redact PII and pack.

Each stage takes the Spark session, the previous stage's output and the source table directory. Every stage except the
last preserves its input schema, including any extra columns. Null text is treated as empty, long texts are never
truncated, and empty input produces empty output. See each stage for how it handles null ids and duplicate rows.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm import exact_dedup, packing, quality, simhash
from opsmetrics.llm.corpus import read_corpus_table, unique_column_name
from opsmetrics.llm.pii.examples import generate_synthetic_examples
from opsmetrics.llm.pii.model import fit_detector
from opsmetrics.llm.pii.redaction import redact
from opsmetrics.llm.queries import WORD_TOKENIZER, get_tokenizer_path, with_checksums
from opsmetrics.operators.rows import update_where
from opsmetrics.session import build_session, snapshot
from opsmetrics.sources.files import HadoopFileSystem


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample documents towards those labelled good. Duplicate rows are kept or dropped together."""
    resampler, sample_size = quality.fit_resampler_from_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return resampler.sample(sample_size)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls last) in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed. No rows are dropped."""
    hash_col = unique_column_name(docs, "hash_before")
    redacted = redact(
        docs.withColumn(hash_col, F.xxhash64("text")),
        fit_detector(generate_synthetic_examples(spark)),
    )
    return update_where(
        redacted, F.xxhash64("text") != F.col(hash_col), {"n_chars": F.length("text")}
    ).drop(hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences matching the corpus source mix. Return one row per chunk with its ids."""
    return with_checksums(
        packing.pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER))
    )


STAGES = [
    ("quality", select_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage to ``output`` and resume from the first incomplete stage on restart.

    Each stage attempt writes to its own directory, and the ``<stage>.done`` marker records the successful one.
    The source tables must not change between runs. An ``output`` created from another source directory is rejected.
    """
    fs = HadoopFileSystem(spark)
    origin_path = f"{output}/origin"
    docs = read_corpus_table(spark, sf_dir, "documents")
    if not fs.exists(origin_path):
        fs.create(origin_path, fs.qualified(sf_dir).encode())
    if (recorded_source_dir := fs.read_text(origin_path)) != fs.qualified(sf_dir):
        raise ValueError(
            f"{output} holds the stages of another corpus, {recorded_source_dir}."
        )
    for name, stage in STAGES:
        marker_path = f"{output}/{name}.done"
        if not fs.exists(marker_path):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{attempt_dir}")
            fs.create(marker_path, attempt_dir.encode())
        docs = spark.read.parquet(f"{output}/{fs.read_text(marker_path)}")
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder that keeps every stage's result; name it again to resume",
    )
    arguments = parser.parse_args()
    run_resumably(build_session("corpus_pipeline"), arguments.tables, arguments.output)


if __name__ == "__main__":
    main()
