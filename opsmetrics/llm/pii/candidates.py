"""High-recall generators of candidate PII spans, and the features used to score them.

Each generator scans the text independently, so candidates can overlap. Four of them match the standard formats; a match
that also passes validation for its PII type is a *base* span, which is redacted regardless of the model's score.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.llm.pii.expressions import packed_length, let, prefix_scan

PII_TYPES = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 32

# Context keywords that indicate each PII type or a non-PII number, in English, German, French and Spanish.
CUE_WORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_WORDS = (
    "order",
    "invoice",
    "version",
    "isbn",
    "serial",
    "tracking",
    "total",
    "rechnung",
    "facture",
    "pedido",
)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""

    def term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _is_valid_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card(value: Column) -> Column:
    return F.when(
        F.length(extract_digits(value)).between(14, 19),
        luhn_remainder(extract_digits(value)) == 0,
    ).otherwise(False)


def _is_valid_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of type ``kind`` from the leftmost, non-overlapping matches of ``pattern``.

    ``needs`` is a prefilter regex found in every match, so most texts skip the scan. ``is_base`` is the validator.
    Quantifiers are possessive and start at a run boundary, so a scan takes linear time and little stack space.
    """

    kind: str
    needs: str
    pattern: str
    is_base: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    # Standard formats.
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ip
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){12,}+", _is_valid_card),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_valid_phone),
    # Obfuscated e-mail addresses, IPv6, 4x4-digit card numbers among other digits, and local phone formats.
    CandidateGenerator(
        "email",
        r"[\[(][Aa][Tt][\])]",
        r"(?i)(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++){1,4}+",
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]{0,4}:",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}+[0-9a-f]{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ ./-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?"
        r"(?:0[0-9](?:[ .][0-9]{2}){4}|(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)?[0-9]{3}[ .-]?[0-9]{3,5})(?!\w)",
    ),
)


def with_candidates(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add an array-of-structs column with the candidates in ``text_col``, which must hold valid, non-null text.

    Each candidate has ``start`` and ``end`` positions, ``kind`` and ``generator`` indices, ``is_base``, the matched
    ``value``, and the context immediately ``before`` and ``after`` it.
    """
    text = F.col(text_col)
    prefilters = list(
        dict.fromkeys(generator.needs for generator in CANDIDATE_GENERATORS)
    )

    def build_scans(prefilter: str) -> Column:
        scans = [
            _scan(text, i)
            for i, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.needs == prefilter
        ]
        return F.when(
            text.rlike(prefilter), F.array_compact(F.array(*scans))
        ).otherwise(F.array())

    return df.withColumn(
        output_col,
        F.flatten(F.transform(F.concat(*map(build_scans, prefilters)), _locate)),
    )


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = candidate["after"]
    groups = F.regexp_extract_all(value, F.lit(r"\w+"), 0)
    has_cue_word = F.array(
        *(before.rlike(_build_keyword_regex(CUE_WORDS[kind])) for kind in PII_TYPES)
    )
    columns = (
        candidate["generator"],
        candidate["is_base"],
        _is_valid_card(value),
        F.length(value),
        F.length(extract_digits(value)),
        F.size(groups),
        F.length(F.get(groups, 0)),
        F.length(F.try_element_at(groups, F.lit(-1))),
        value.rlike("^[(0]"),
        value.rlike("^[3-6]"),
        value.contains("::"),
        value.contains("."),
        has_cue_word[candidate["kind"]],
        before.rlike(_build_keyword_regex(NON_PII_WORDS)),
        before.rlike(r"(?:\w|[0-9][.,-])\z") | after.rlike(r"^(?:\w|[.,-][0-9])"),
    )
    return F.array(*(column.cast("double") for column in columns))


def _scan(text: Column, gen_idx: int) -> Column:
    """Return a struct of the generator's index, its matches and the gaps around them, or null if nothing matches."""
    pattern = CANDIDATE_GENERATORS[gen_idx].pattern

    def with_gaps(values: Column) -> Column:
        scan = F.struct(
            F.lit(gen_idx).alias("generator"),
            values.alias("values"),
            F.split(text, pattern).alias("gaps"),
        )
        return F.when(F.size(values) > 0, scan)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def _locate(scan: Column) -> Column:
    """Convert a scan into candidates, computing positions as prefix sums of the match and gap lengths."""
    gen_idx = scan["generator"]
    values = scan["values"]
    gaps = scan["gaps"]

    def build_candidate(ends: Column, value: Column, i: Column) -> Column:
        checks = (
            F.when(gen_idx == j, gen.is_base(value))
            for j, gen in enumerate(CANDIDATE_GENERATORS)
            if gen.is_base
        )
        return F.struct(
            (ends[i + 1] - packed_length(value)).alias("start"),
            ends[i + 1].alias("end"),
            F.lit(
                [PII_TYPES.index(generator.kind) for generator in CANDIDATE_GENERATORS]
            )[gen_idx].alias("kind"),
            gen_idx.alias("generator"),
            F.coalesce(*checks, F.lit(False)).alias("is_base"),
            value.alias("value"),
            F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    strides = F.transform(
        values, lambda value, i: packed_length(gaps[i]) + packed_length(value)
    )
    return let(
        prefix_scan(strides, operator.add),
        lambda ends: F.transform(values, partial(build_candidate, ends)),
    )


def _build_keyword_regex(words: tuple[str, ...]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
