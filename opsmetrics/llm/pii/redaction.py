"""PII detection and redaction. All transformations are row-level, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.llm.corpus import doc_id, unique_column_name, sanitize_text
from opsmetrics.llm.pii.candidates import PII_TYPES, features, with_candidates
from opsmetrics.llm.pii.expressions import (
    byte_offset,
    code_point_offset,
    let,
    prefix_scan,
)
from opsmetrics.llm.pii.model import PiiDetector, scores


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, with spans sorted by start and then ``PII_TYPES`` order.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``is_base`` and ``score``. Base
    spans are always included with score 1, even if they overlap. Any other candidate is included if its score meets
    the threshold for its PII type and it is not contained in an already selected span.

    Null or empty texts have no spans, and long texts are not truncated. Null ids and duplicate rows get no special
    handling, empty input returns no rows, and other columns are ignored.
    """

    def to_output_span(span: Column) -> Column:
        start = code_point_offset(span["start"]).alias("start")
        end = code_point_offset(span["end"]).alias("end")
        return F.struct(
            _pii_type_name(span).alias("kind"),
            start,
            end,
            *_select_fields(span, "is_base", "score"),
        )

    detected = _with_spans(
        docs.select(doc_id(), sanitize_text().alias("text")), "text", "spans", detector
    )
    sortable = F.transform(
        "spans",
        lambda span: F.struct(
            *_select_fields(span, "start", "kind", "end", "is_base", "score")
        ),
    )
    return detected.select(
        "doc_id", F.transform(F.sort_array(sortable), to_output_span).alias("spans")
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each ``find_pii`` span with a placeholder such as ``[EMAIL]``. Overlapping spans share one placeholder.

    No rows are dropped. Texts without spans (including nulls) and all other columns are left unchanged.
    """
    text_col = unique_column_name(docs, "valid_text")
    spans_col = unique_column_name(docs, "spans")

    def replace_spans(content: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            gap = F.substring(
                content,
                byte_offset(max_ends[i]) + 1,
                byte_offset(span["start"] - max_ends[i]),
            ).cast("string")
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(gap, F.lit("["), F.upper(_pii_type_name(span)), F.lit("]")),
            )

        suffix = F.substr(content, byte_offset(F.element_at(max_ends, -1)) + 1).cast(
            "string"
        )
        return F.concat(
            F.array_join(F.transform(spans_col, redact_segment), ""), suffix
        )

    redacted = let(
        F.col(text_col).cast("binary"),
        lambda content: let(
            _running_max_end(F.col(spans_col)),
            lambda max_ends: replace_spans(content, max_ends),
        ),
    )
    detected = _with_spans(
        docs.withColumn(text_col, sanitize_text()), text_col, spans_col, detector
    )
    return detected.withColumn(
        "text", F.when(F.size(spans_col) > 0, redacted).otherwise(F.col("text"))
    ).drop(text_col, spans_col)


def _with_spans(
    df: DataFrame, text_col: str, output_col: str, detector: PiiDetector
) -> DataFrame:
    """Add the selected spans, sorted by start, with positions and PII types encoded as in ``with_candidates``."""
    candidates_col = unique_column_name(df, "candidates")
    features_col = unique_column_name(df, "described")
    thresholds = F.lit(list(detector.thresholds))

    def apply_threshold(candidate: Column, score: Column) -> Column:
        is_base = candidate["is_base"]
        # For spans with the same start, sort base spans first, then by descending length.
        precedence = F.struct(
            (~is_base).alias("is_added"), (-candidate["end"]).alias("shortness")
        ).alias("precedence")
        start, *rest = _select_fields(candidate, "start", "kind", "end", "is_base")
        span = F.struct(
            start,
            precedence,
            *rest,
            F.when(is_base, 1.0).otherwise(score).alias("score"),
        )
        return F.when(is_base | (score >= thresholds[candidate["kind"]]), span)

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: s["is_base"] | (s["end"] > max_ends[i])
            ),
        )

    accepted = F.sort_array(
        F.array_compact(
            F.zip_with(
                candidates_col,
                scores(detector.score_sql, features_col),
                apply_threshold,
            )
        )
    )
    return (
        with_candidates(df, text_col, candidates_col)
        .withColumn(features_col, F.transform(candidates_col, features))
        .withColumn(output_col, let(accepted, drop_nested_spans))
        .drop(candidates_col, features_col)
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end position of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end))


def _pii_type_name(span: Column) -> Column:
    return F.lit(list(PII_TYPES))[span["kind"]]


def _select_fields(struct: Column, *names: str) -> list[Column]:
    return [struct[name].alias(name) for name in names]
