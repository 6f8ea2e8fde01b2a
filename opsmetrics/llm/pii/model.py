"""Gradient-boosted tree classifier for candidate spans, trained with Spark ML and applied as one SQL expression."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.functions.columns import to_flag, is_true
from opsmetrics.llm.corpus import sanitize_text
from opsmetrics.llm.pii.candidates import PII_TYPES, features, with_candidates
from opsmetrics.llm.pii.expressions import code_point_offset
from opsmetrics.session import snapshot

# Hold out one in N annotated texts from training to calibrate the thresholds.
CALIBRATION_FOLD = 4
# Round scores to this many decimals to bound the size of the calibration table.
SCORE_DECIMALS = 3


@dataclass(frozen=True)
class PiiDetector:
    """``score_sql`` scores an array named ``features`` from 0 to 1. ``thresholds`` are in ``PII_TYPES`` order."""

    score_sql: str
    thresholds: tuple[float, ...]


def fit_detector(
    annotated: DataFrame,
    min_precision: float = 0.98,
    num_trees: int = 10,
    max_depth: int = 6,
    max_patterns: int = 200_000,
) -> PiiDetector:
    """Train and calibrate a detector on texts with labelled ``spans`` (``kind``, ``start``, ``end`` in code points).

    A candidate is positive if it exactly matches a labelled span. Sub-spans of a labelled span and base spans need no
    classification and are excluded. Candidates with identical features and labels are aggregated into one weighted
    row, and training uses the ``max_patterns`` most frequent rows.

    Each PII type's threshold is set just below the lowest score at which cumulative precision on the held-out set
    reaches ``min_precision``. A type that never reaches it (e.g. with no annotations) yields only base spans.
    """
    labelled = snapshot(_label_candidates(annotated))
    training = (
        labelled.filter(~F.col("held_out"))
        .orderBy(F.desc("count"), "features", "label")
        .limit(max_patterns)
    )
    if training.isEmpty():
        return PiiDetector("0D", (math.inf,) * len(PII_TYPES))
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.4, weightCol="count", seed=0
    )
    # Use one partition: the training set is small, and each level of each tree runs a job with a task per partition.
    model = classifier.fit(
        training.select(
            array_to_vector("features").alias("features"), "label", "count"
        ).repartition(1)
    )
    terms = (
        f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    score_sql = f"round(1 / (1 + exp(-2 * ({' + '.join(terms)}))), {SCORE_DECIMALS})"
    scored = labelled.filter("held_out").withColumn(
        "score", scores(score_sql, "array(features)")[0]
    )
    return PiiDetector(score_sql, _calibrate_thresholds(scored, min_precision))


def scores(score_sql: str, feature_arrays_sql: str) -> Column:
    """Score each feature array in ``feature_arrays_sql``, a SQL expression for an array of feature arrays."""
    return F.expr(f"transform({feature_arrays_sql}, features -> {score_sql})")


def _label_candidates(annotated: DataFrame) -> DataFrame:
    texts = with_candidates(
        annotated.select(sanitize_text().alias("text"), "spans"), "text", "candidates"
    )
    candidate = F.col("candidate")
    pii_type = F.lit(list(PII_TYPES))[F.col("candidate.kind")]
    start = code_point_offset(candidate["start"])
    end = code_point_offset(candidate["end"])
    is_exact_match = F.exists(
        "spans",
        lambda s: (s["kind"] == pii_type) & (s["start"] == start) & (s["end"] == end),
    )
    enclosing_spans = F.filter(
        "spans", lambda s: (s["start"] <= start) & (s["end"] >= end)
    )
    is_subspan = F.exists(
        enclosing_spans, lambda s: s["end"] - s["start"] > end - start
    )
    return (
        texts.withColumn("candidate", F.explode_outer("candidates"))
        .filter(~candidate["is_base"] & (is_exact_match | ~is_true(is_subspan)))
        .groupBy(
            (F.pmod(F.xxhash64("text"), CALIBRATION_FOLD) == 0).alias("held_out"),
            candidate["kind"].alias("kind"),
            features(candidate).alias("features"),
            to_flag(is_exact_match).alias("label"),
        )
        .count()
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the subtree starting at the next line of a tree's debug string to a SQL expression."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return f"{float(line.removeprefix('Predict: '))!r}D"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"IF(features[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"


def _calibrate_thresholds(scored: DataFrame, min_precision: float) -> tuple[float, ...]:
    score_window = Window.partitionBy("kind").orderBy(F.desc("score"))
    thresholds = dict(
        scored.groupBy("kind", "score")
        .agg(
            F.sum("count").alias("candidates"),
            F.sum(F.col("count") * F.col("label")).alias("right"),
        )
        .withColumn(
            "precision",
            F.sum("right").over(score_window) / F.sum("candidates").over(score_window),
        )
        .withColumn(
            "threshold",
            (F.col("score") + F.lead("score", default=0.0).over(score_window)) / 2,
        )
        # Also require a majority of true positives at this score, so higher scores cannot mask its low precision.
        .filter(
            (F.col("precision") >= min_precision)
            & (2 * F.col("right") > F.col("candidates"))
        )
        .groupBy("kind")
        .agg(F.min("threshold"))
        .collect()
    )
    return tuple(
        thresholds.get(type_index, math.inf) for type_index in range(len(PII_TYPES))
    )
