"""Queries that run the corpus operators with production settings on full tables read from a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm import (
    exact_dedup,
    neighbours,
    packing,
    pieces,
    quality,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
)
from opsmetrics.llm.corpus import read_corpus_table
from opsmetrics.llm.pii.candidates import PII_TYPES
from opsmetrics.llm.pii.examples import generate_synthetic_examples
from opsmetrics.llm.pii.model import fit_detector
from opsmetrics.llm.pii.redaction import find_pii
from opsmetrics.session import get_shared_dir
from opsmetrics.sources.files import HadoopFileSystem

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and spans. A third of the ids are ``held_out``; their labels are unused."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "spans"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base span counts by PII type, a digest of its base spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    detected = find_pii(
        read_corpus_table(spark, folder, "documents"),
        fit_detector(generate_synthetic_examples(spark)),
    )
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detected.select(
        "doc_id",
        *map(count_base_spans, PII_TYPES),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled high quality, and whether it is sampled."""
    docs, labels = (
        read_corpus_table(spark, folder, table) for table in ("documents", "labels")
    )
    resampler, sample_size = quality.fit_resampler_from_labels(docs, labels)
    return resampler.report(sample_size)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical id and size of each document's exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, folder, "documents")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document stats and a digest of the remaining text."""
    return suffix_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared folder and return record metadata read back via the index."""
    archive_dir = HadoopFileSystem(spark).temporary_folder(get_shared_dir(spark))
    index = warc.write_archive(
        read_corpus_table(spark, folder, "pages"), archive_dir, min_revisit_bytes=100
    )
    return warc.read_records(index, archive_dir).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours among all embeddings for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    return with_checksums(
        packing.pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    ).drop("ids")


def dropout_encodings(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with BPE dropout of 0.1, and a digest of the decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    encoded = pieces.encode(
        docs,
        get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir),
        dropout=0.1,
        verify=True,
    )
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        digest,
        "lossless",
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed chunk."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )
