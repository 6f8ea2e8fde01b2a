"""Tests for PII detection against reference regexes, and for the model on unseen text. All PII is synthetic."""

from __future__ import annotations

import math
import re
from hashlib import sha256
from random import Random

import pytest

from opsmetrics.llm import queries
from opsmetrics.llm.pii.candidates import PII_TYPES
from opsmetrics.llm.pii.examples import generate_synthetic_examples
from opsmetrics.llm.pii.model import PiiDetector, fit_detector
from opsmetrics.llm.pii.redaction import find_pii, redact
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows, sample_folder


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_digits = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def base_spans(text: str) -> list[tuple]:
    matches = (
        (pii_type, match)
        for pii_type, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (
            (pii_type, *match.span())
            for pii_type, match in matches
            if RULES[pii_type][1](match[0])
        ),
        key=lambda span: span[1],
    )


def detect_base_spans(spark, detector, texts) -> list[list[tuple]]:
    results = find_pii(make_documents_df(spark, enumerate(texts)), detector).collect()
    return [
        [tuple(span[:3]) for span in row.spans if span.is_base]
        for row in sorted(results)
    ]


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return fit_detector(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, detector):
    fragments = [
        "a@b.c",
        "x_y",
        "@",
        ".",
        " ",
        "-",
        "+",
        "🙂",
        "é\n",
        "1.2.3.4",
        "0255",
        "256",
        "7",
        "(55)",
    ]
    fragments += [
        "+1 555 010 9999",
        "4111111111111111",
        "3056 9309 0259 04",
        "4222222222222",
        "00000000000000000000",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(2000)]
    expected = list(map(base_spans, texts))
    assert detect_base_spans(spark, detector, texts) == expected
    assert {span[0] for spans in expected for span in spans} == set(PII_TYPES)


def test_long_runs_and_many_matches_are_fully_scanned(spark, detector):
    size = 300_000
    texts = [
        "a" * size + " b@c.d",
        "1 " * size + "x 1.2.3.4",
        "7" * size,
        "a@b" + ".c" * size,
        "é a@b.c " * 20_000,
    ]
    assert detect_base_spans(spark, detector, texts) == [
        [("email", size + 1, size + 6)],
        [("ip", 2 * size + 2, 2 * size + 9)],
        [],
        [("email", 0, 2 * size + 3)],
        [("email", 8 * n + 2, 8 * n + 7) for n in range(20_000)],
    ]


def test_model_detects_additional_spans_from_format_and_context(spark, detector):
    redactions = {
        "call me at (415) 555-0171 or +1 (984) 555-0127.": "call me at [PHONE] or [PHONE].",
        "🙂 jane [at] example [dot] com, é a.b@example.org é": "🙂 [EMAIL], é [EMAIL] é",
        "card 4111 1111 1111 1111 11/28": "card [CARD] 11/28",
        "visa: 4111111111111112": "visa: [CARD]",
        "host 2001:db8::8a2e:370 and 10.0.0.1": "host [IP] and [IP]",
        "phone: 4155550171": "phone: [PHONE]",
        "order 4111111111111111 for root@10.0.0.1": "order [CARD] for [EMAIL]",
    }
    non_pii_texts = [
        "order 4155550171 of 2024-01-15 at 12:30:45",
        "and 4111111111111112, version 1.2.300.4",
        "Copyright 2001-2019, 1 000 000 copies, pi is 3.14159265",
        'token = "a4111111111111112f4155550171b"',
    ]
    redacted_df = redact(
        make_documents_df(spark, enumerate([*redactions, *non_pii_texts])), detector
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate([*redactions.values(), *non_pii_texts])
    )


def test_thresholds_maintain_precision_and_recall_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(spark, per_template=10, seed=1).collect()
    ground_truth = {
        (doc_id, *span)
        for doc_id, example in enumerate(examples)
        for span in example.spans
    }
    results = find_pii(
        make_documents_df(spark, enumerate(example.text for example in examples)),
        detector,
    ).collect()
    detected_spans = {
        (row.doc_id, *span[:3]): span.is_base for row in results for span in row.spans
    }
    model_spans = {span for span, is_base in detected_spans.items() if not is_base}
    assert len(model_spans & ground_truth) > 0.95 * len(model_spans) > 200
    assert len(ground_truth & detected_spans.keys()) > 0.88 * len(ground_truth)


def test_redact_preserves_edge_case_rows_and_avoids_python_operators_and_shuffles(
    spark, detector
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    redacted_df = redact(docs, detector)
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        redacted_df, "doc_id", "text", "source", "spans"
    ) == sort_rows((*row, "extra") for row in EDGE_CASE_ROWS)
    assert find_pii(make_documents_df(spark, []), detector).isEmpty()
    unshuffled_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(redact(unshuffled_df, detector))
    )


def test_detects_only_base_spans_without_training_examples(spark):
    detector = fit_detector(generate_synthetic_examples(spark, per_template=0))
    assert set(detector.thresholds) == {math.inf}
    redacted_df = redact(
        make_documents_df(spark, [(1, "a@b.c, phone 415-555-0171")]), detector
    )
    assert redacted_df.first().text == "[EMAIL], phone 415-555-0171"


def test_query_returns_base_spans_plus_cards_adjacent_to_other_digits(
    spark, detector, monkeypatch
):
    def serialize_spans(spans) -> str:
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )

    monkeypatch.setattr(queries, "fit_detector", lambda examples: detector)
    expected = []
    for row in read_sample_rows("documents"):
        rule_spans = base_spans(row["text"])
        card_spans = {
            ("card", *match.span())
            for match in re.finditer(r"\b[0-9]{16}\b", row["text"])
            if is_card(match[0])
        }
        counts = (
            sum(span[0] == pii_type for span in rule_spans) for pii_type in PII_TYPES
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialize_spans(rule_spans).encode()).hexdigest(),
                serialize_spans({*rule_spans, *card_spans}),
            )
        )
    assert collect_sorted_rows(
        queries.personal_data(spark, sample_folder("sf0.01"))
    ) == sorted(expected)
