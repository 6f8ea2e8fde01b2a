"""Quality filtering by importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models are fitted, one on a high-quality target corpus and one on the full raw corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.

The features are token unigrams, token bigrams and word shape bigrams. A word's shape encodes its capitalisation and
whether it repeats either of the previous two tokens, which captures all-caps text and repetition even for unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.arrays import mix64
from opsmetrics.llm.corpus import doc_id, text_bytes, sanitize_text
from opsmetrics.llm.tasks import Columns, map_partitions, ship_package, slices
from opsmetrics.llm.words import Tokens
from opsmetrics.operators.joins import lookup_join
from opsmetrics.session import snapshot

QUANTILE_ERROR = 0.001


class ImportanceResampler:
    """Samples documents from a raw corpus to match a target distribution.

    Both models hash all n-grams of all texts into ``2 ** bucket_bits`` buckets. ``smoothing`` is a pseudocount added to
    the numerator and denominator of each bucket's ratio to limit the influence of rare n-grams. Sampling is
    deterministic for a given ``seed``.

    Null or empty texts have log weight 0, as do all texts if the target is empty. Long texts are not truncated. Null
    ids are sampled like any other. Duplicate rows tie, so they are kept or dropped together. An empty corpus returns
    no rows.

    Attributes:
        scores: one row per document with ``doc_id``, ``log_weight`` and ``sampling_key`` (log weight plus noise).
    """

    def __init__(
        self,
        docs: DataFrame,
        target: DataFrame,
        bucket_bits: int = 16,
        smoothing: float = 10.0,
        seed: int = 0,
    ):
        target_counts = count_ngrams(target, bucket_bits)
        raw_counts = count_ngrams(docs, bucket_bits)
        expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        self._docs = docs
        self._log_weight = _log_weight(
            docs.sparkSession,
            np.log((target_counts + smoothing) / (expected + smoothing)),
        )
        self._noise = _gumbel_noise(seed)
        weighted = docs.select(
            doc_id(), self._log_weight.alias("log_weight"), self._noise.alias("noise")
        )
        self.scores = snapshot(
            weighted.selectExpr(
                "doc_id", "log_weight", "log_weight + noise AS sampling_key"
            )
        )

    def natural_size(self, min_fraction: float = 0.0) -> int:
        """Return the number of documents with a non-negative log weight, or ``min_fraction`` of the total if larger."""
        total, num_target_like = self.scores.agg(
            F.count("*"), F.count_if(F.col("log_weight") >= 0)
        ).first()
        return max(num_target_like, math.ceil(min_fraction * total))

    def report(self, size: int) -> DataFrame:
        """Return ``scores`` with a ``kept`` column flagging the ``size`` sampled documents."""
        return self.scores.withColumn(
            "kept",
            F.col("sampling_key") >= kth_largest(self.scores, "sampling_key", size),
        )

    def sample(self, size: int) -> DataFrame:
        """Return the sampled documents with all columns. Weights are recomputed to avoid shuffling texts for a join."""
        return self._docs.filter(
            self._log_weight + self._noise
            >= kth_largest(self.scores, "sampling_key", size)
        )


def fit_resampler_from_labels(
    docs: DataFrame, labels: DataFrame
) -> tuple[ImportanceResampler, int]:
    """Fit a resampler targeting the documents with ``quality`` 1 in ``labels``, and return it with a sample size.

    The sample size is at least the corpus size times the fraction of positive labels. Null labels are ignored.
    """
    is_positive = F.col("quality") == 1
    resampler = ImportanceResampler(
        docs,
        lookup_join(
            docs, labels.filter(is_positive).select("doc_id"), "doc_id", "left_semi"
        ),
    )
    return resampler, resampler.natural_size(
        labels.agg(F.avg(is_positive.cast("int"))).first()[0] or 0.0
    )


def count_ngrams(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Counts are pre-aggregated within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(
                _hash_ngrams(batch["text"], bucket_bits)[1].ravel(),
                minlength=len(counts),
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        docs.select(sanitize_text().alias("text")),
        count_partition,
        "bucket long, ngrams long",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), 1 << bucket_bits
    )


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest value without sorting: inf if ``k`` < 1, or -inf if ``k`` exceeds the row count.

    Each pass bounds the value between two approximate quantiles, reducing the remaining rows by about 200x.
    """
    value, num_rows = F.col(column), df.count()
    if not 1 <= k <= num_rows:
        return math.inf if k < 1 else -math.inf
    while True:
        quantile = 1 - (k - 0.5) / num_rows
        quantile_bounds = [
            max(quantile - 2 * QUANTILE_ERROR, 0.0),
            min(quantile + 2 * QUANTILE_ERROR, 1.0),
        ]
        low, high = df.approxQuantile(column, quantile_bounds, QUANTILE_ERROR)
        bucket = (
            F.when(value > high, 0)
            .when(value == high, 1)
            .when(value > low, 2)
            .when(value == low, 3)
            .otherwise(4)
        )
        for bucket_id, num_rows in sorted(df.groupBy(bucket).count().collect()):
            if k <= num_rows:
                break
            k -= num_rows
        if bucket_id in (1, 3):
            return high if bucket_id == 1 else low
        df = df.filter(bucket == bucket_id)


def _hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's text index and a (3, num_tokens) array of buckets for the n-grams ending at each token."""
    tokens = Tokens(texts, with_symbols=True)
    has_previous = np.roll(tokens.texts, 1) == tokens.texts
    has_previous[:1] = False

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * has_previous

    hashes = tokens.hashes()
    prev_hashes = lag(hashes)
    is_repeat = (hashes == prev_hashes) | (hashes == lag(prev_hashes))
    shapes = np.where(
        tokens.is_word, (1 + tokens.capitals + 4 * is_repeat).astype(np.uint64), hashes
    )
    ngrams = np.stack(
        [hashes, mix64(3 * prev_hashes + hashes), mix64(11 * lag(shapes) + shapes)]
    )
    return tokens.texts, (ngrams >> (64 - bucket_bits)).view(np.int64)


def _log_weight(spark: SparkSession, log_ratios: np.ndarray) -> Column:
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_log_weights(batch: pa.RecordBatch) -> np.ndarray:
        text_indices, buckets = _hash_ngrams(batch["text"], bucket_bits)
        return np.bincount(text_indices, log_ratios[buckets].sum(axis=0), len(batch))

    @F.arrow_udf("double")
    def log_weight_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *map(
                        compute_log_weights,
                        slices([pa.record_batch({"text": texts})], "text"),
                    ),
                ]
            )
        )

    ship_package(spark)
    return log_weight_udf(sanitize_text())


def _gumbel_noise(seed: int) -> Column:
    """Generate standard Gumbel noise from a row hash, so results are deterministic across task retries."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id(), text_bytes()), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))
