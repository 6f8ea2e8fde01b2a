"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as clean or toxic based on the word, its stems and the neighbouring tags. The forward-backward
algorithm computes each word's marginal probability, and runs of likely toxic words become spans. The document score is
a logistic function of the top marginals, so a toxic passage has the same effect regardless of document length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_parent_indices,
    find_run_starts,
)
from opsmetrics.llm.corpus import doc_id, sanitize_text
from opsmetrics.llm.crf import ChainCrf, TokenSequences, fit_crf
from opsmetrics.llm.tasks import Columns, map_slices, slices
from opsmetrics.llm.words import Tokens

SCORE_SCHEMA = "doc_id long, score double, spans array<struct<start: long, end: long, probability: double>>"
STEM_LENGTHS = range(3, 11)
TOP_MARGINALS = 3
SPAN_THRESHOLD = 0.5
# A cue is a word or stem whose lift (relative frequency in toxic versus clean documents) exceeds this threshold.
CUE_LIFT = 10
MIN_CUE_COUNT = 3
# Maximum expected number of false-positive cues among features with the same frequency.
FALSE_CUE_RATE = 0.02
CUE_PASSES = 3
SKETCH_SIZE = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger, plus logistic regression coefficients for a document's top marginals and the intercept."""

    tagger: ChainCrf
    coefficients: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    span_column: str | None = None,
    max_sample_docs: int = 10_000,
    max_sample_bytes: int = 12_000_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    If given, ``span_column`` supplies token labels as an array of ``start`` and ``end`` code point offsets. Otherwise
    they are inferred: a token in a toxic document is labelled toxic if its word or one of its stems is far rarer in
    clean documents and the difference is statistically significant.

    Training uses a deduplicated, hash-based sample of whole texts, capped at ``max_sample_docs`` and
    ``max_sample_bytes`` with half of each budget per class. Texts over 5% of the byte budget are excluded, as are rows
    with a null id or label. With no toxic examples, the model finds no spans and never scores above 0.5.
    """
    sample, class_counts = _sample_training_docs(
        docs, labels, span_column, max_sample_docs, max_sample_bytes
    )
    sequence_batches = []
    lengths = []
    span_labels = []
    for batch in slices(sample.to_batches(), "text"):
        tokens = Tokens(batch["text"])
        sequence_batches.append(_build_token_sequences(tokens))
        lengths.append(np.diff(tokens.bounds))
        span_labels.append(_label_tokens_from_spans(tokens, batch["spans"]))
    if not sequence_batches:
        empty_sequences = _build_token_sequences(Tokens(pa.array([], pa.string())))
        return ToxicityModel(
            fit_crf(empty_sequences, np.zeros(0, bool)), np.zeros(TOP_MARGINALS + 1)
        )

    sequences = TokenSequences.concatenate(sequence_batches)
    doc_indices = lengths_to_parent_indices(np.concatenate(lengths))
    doc_labels = sample["toxic"].to_numpy()
    doc_mask = _near_dedup_mask(sequences, doc_indices, len(doc_labels))
    token_mask = doc_mask[doc_indices]
    sequences = TokenSequences(
        sequences.features, sequences.words[token_mask], sequences.opens[token_mask]
    )
    doc_indices = doc_indices[token_mask]
    tagger = fit_crf(
        sequences,
        (
            np.concatenate(span_labels)[token_mask]
            if span_column
            else _infer_token_labels(sequences, doc_indices, doc_labels == 1)
        ),
    )

    features = _build_document_features(
        tagger.marginals(sequences), doc_indices, len(doc_labels)
    )[doc_mask]
    doc_labels = doc_labels[doc_mask]
    weights = class_counts[doc_labels] / np.bincount(doc_labels)[doc_labels]
    return ToxicityModel(
        tagger, _fit_logistic(features, doc_labels, weights / weights.mean())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per document with ``doc_id``, a ``score`` from 0 to 1, and toxic ``spans`` as code point offsets.

    Scores depend only on the text, which is never truncated. Null or empty text gets no spans and the baseline score of
    a text with no sign of toxicity. Null ids and duplicate rows are scored normally, empty input returns no rows, and
    extra columns are ignored. No shuffle is required.
    """

    def score_slice(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["text"])
        marginals = model.tagger.marginals(_build_token_sequences(tokens))
        scores = _sigmoid(
            _build_document_features(marginals, tokens.texts, len(batch))
            @ model.coefficients
        )
        return batch["doc_id"], scores.round(9), _extract_spans(tokens, marginals)

    return map_slices(
        docs.select(doc_id(), sanitize_text().alias("text")),
        score_slice,
        SCORE_SCHEMA,
        "text",
    )


def _sample_training_docs(
    docs: DataFrame,
    labels: DataFrame,
    span_column: str | None,
    max_docs: int,
    max_bytes: int,
) -> tuple[pa.Table, np.ndarray]:
    """Collect a sample of ``text``, ``toxic`` and ``spans``, and the total label count per class.

    Only the sampled texts are shuffled or collected.
    """
    spans = (
        F.col(span_column)
        if span_column
        else F.lit(None).cast("array<struct<start: long, end: long>>")
    )
    valid_labels = labels.select(
        doc_id(), F.col("toxic").cast("int"), spans.alias("spans")
    ).where(F.col("toxic").isin(0, 1))
    texts = docs.select(doc_id(), sanitize_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    candidates = (
        texts.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .where(F.col("bytes") <= max_bytes // 20)
        .join(valid_labels, "doc_id")
        .groupBy("draw", "bytes")
        .agg(F.max(F.struct("toxic", "doc_id", "spans")).alias("label"))
        .select("draw", "bytes", "label.*")
    )
    clean_docs, toxic_docs = (
        candidates.where(F.col("toxic") == label).orderBy("draw").limit(max_docs // 2)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    selected_docs = (
        clean_docs.union(toxic_docs)
        .withColumn("fits", cumulative_bytes <= max_bytes // 2)
        .where("fits")
    )
    sample = texts.join(F.broadcast(selected_docs), ["doc_id", "draw"]).dropDuplicates(
        ["draw"]
    )
    class_counts = valid_labels.agg(
        *(F.count_if(F.col("toxic") == label) for label in (0, 1))
    ).first()
    return sample.select("draw", "text", "toxic", "spans").toArrow().sort_by(
        "draw"
    ), np.array(class_counts)


def _build_token_sequences(tokens: Tokens) -> TokenSequences:
    """Build CRF input sequences with hashed word and stem features."""
    word_ids, word_hashes = pd.factorize(tokens.hashes())
    token_indices = np.empty(len(word_hashes), np.int64)
    token_indices[word_ids] = np.arange(len(word_ids))
    stem_hashes = [
        tokens.hashes(token_indices, length) * (tokens.lengths[token_indices] >= length)
        for length in STEM_LENGTHS
    ]
    return TokenSequences(
        np.column_stack([mix64(word_hashes), *stem_hashes]),
        word_ids,
        np.diff(tokens.texts, prepend=-1) > 0,
    )


def _label_tokens_from_spans(tokens: Tokens, spans: pa.Array) -> np.ndarray:
    in_span = np.zeros(len(tokens.starts), bool)
    for doc_index, doc_spans in enumerate(spans.to_pylist()):
        doc_slice = slice(tokens.bounds[doc_index], tokens.bounds[doc_index + 1])
        for span in doc_spans or ():
            starts = tokens.starts[doc_slice]
            in_span[doc_slice] |= (starts < span["end"]) & (
                starts + tokens.lengths[doc_slice] > span["start"]
            )
    return in_span


def _near_dedup_mask(
    sequences: TokenSequences, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return a mask of the documents that are not near-duplicates of earlier ones, using bottom-k trigram sketches.

    Without this filter, every rare word in a heavily duplicated document would be mistaken for a cue.
    """
    token_hashes = sequences.features[sequences.words, 0]
    is_unique, seen = np.zeros(num_docs, bool), set()
    for doc_index, hashes in enumerate(
        np.split(token_hashes, np.searchsorted(doc_indices, np.arange(1, num_docs)))
    ):
        sketch = set(
            np.unique(mix64(5 * hashes[:-2] + 3 * hashes[1:-1] + hashes[2:]))[
                :SKETCH_SIZE
            ].tolist()
        )
        is_unique[doc_index] = len(sketch & seen) < SKETCH_SIZE // 2
        seen |= sketch
    return is_unique


def _infer_token_labels(
    sequences: TokenSequences, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Infer token labels from document labels. Later passes search for cues in toxic documents that have none yet."""
    vocab_size = len(sequences.features)
    feature_ids = pd.factorize(sequences.features.ravel())[0].reshape(
        sequences.features.shape
    )
    pair_docs, pair_words = np.divmod(
        pd.unique(doc_indices * vocab_size + sequences.words), max(vocab_size, 1)
    )

    def count_features(doc_mask: np.ndarray) -> np.ndarray:
        doc_freqs = np.bincount(pair_words[doc_mask[pair_docs]], minlength=vocab_size)
        return np.bincount(
            feature_ids.ravel(),
            (doc_freqs[:, None] * (sequences.features != 0)).ravel(),
        ).astype(np.int64)

    clean_counts = count_features(~is_toxic)
    is_cue_word = np.zeros(vocab_size, bool)
    is_unmatched = is_toxic.copy()
    for _ in range(CUE_PASSES):
        toxic_counts = count_features(is_unmatched)
        if not toxic_counts.any() or not clean_counts.any():
            break
        totals = toxic_counts + clean_counts
        base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
        candidates = np.flatnonzero(
            (toxic_counts >= MIN_CUE_COUNT)
            & (toxic_counts * (1 - base_rate) > CUE_LIFT * clean_counts * base_rate)
        )
        toxic_rate = np.minimum(toxic_counts[candidates] / totals[candidates], 1 - 1e-9)
        # Chernoff bound on the p-value, Bonferroni-corrected by the number of features with the same total count.
        exponent = totals[candidates] * (
            toxic_rate * np.log(toxic_rate / base_rate)
            + (1 - toxic_rate) * np.log((1 - toxic_rate) / (1 - base_rate))
        )
        cues = candidates[
            np.bincount(totals)[totals[candidates]] * np.exp(-exponent) < FALSE_CUE_RATE
        ]
        is_cue_word |= np.isin(feature_ids, cues).any(axis=1)
        is_unmatched[pair_docs[is_cue_word[pair_words]]] = False
    return is_cue_word[sequences.words] & is_toxic[doc_indices]


def _build_document_features(
    marginals: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return each document's top marginals in descending order, followed by a constant 1 for the intercept."""
    features = np.zeros((num_docs, TOP_MARGINALS + 1))
    features[:, -1] = 1
    doc_starts = find_run_starts(doc_indices)
    remaining = marginals.copy()
    for rank in range(TOP_MARGINALS):
        features[doc_indices[doc_starts], rank] = np.maximum.reduceat(
            remaining, doc_starts
        )
        max_indices = np.flatnonzero(remaining == features[doc_indices, rank])
        remaining[max_indices[find_run_starts(doc_indices[max_indices])]] = 0
    return features


def _extract_spans(tokens: Tokens, marginals: np.ndarray) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals >= SPAN_THRESHOLD)
    run_starts = find_run_starts(
        toxic_indices - np.arange(len(toxic_indices)) + tokens.texts[toxic_indices]
    )
    first = toxic_indices[run_starts]
    last = np.maximum.reduceat(toxic_indices, run_starts)
    ends = tokens.starts[last] + tokens.lengths[last]
    max_probs = np.maximum.reduceat(marginals[toxic_indices], run_starts)
    spans = pa.StructArray.from_arrays(
        [tokens.starts[first], ends, max_probs.round(9)],
        ["start", "end", "probability"],
    )
    return to_list_array(spans, np.searchsorted(first, tokens.bounds))


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.05,
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression with Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        scores = _sigmoid(features @ coefficients)
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + l2_penalty * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (weights * (labels - scores)) - l2_penalty * coefficients,
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
