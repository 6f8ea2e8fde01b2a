"""Synthetic labelled training data from templates: fake PII and hard negatives, with and without cue words."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.pii.candidates import (
    CUE_WORDS,
    NON_PII_WORDS,
    extract_digits,
    luhn_remainder,
)

# Character set for each format placeholder. An exclamation mark is replaced with the Luhn check digit.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "~": string.hexdigits[:16],
}

# Formats labelled as PII unless preceded by a non-PII word.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "????.???@?????.com",
        "????? [at] ?????? [dot] org",
        "???##(at)?????.net",
    ),
    "ip": (
        "1##.%#.1##.%",
        "2~~~:~~~:~~~~:~~:~~~~:~~~~:~~~:~~~~",
        "2~~~:~~~::~~~~:~~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###.####.####.###!",
        "5###/####/####/###!",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+%% %## #######",
        "(%##) %##-####",
        "%##-%##-####",
        "0% ## ## ## ##",
    ),
}
# Formats labelled as PII only after a cue word, such as mistyped card numbers and local phone numbers.
AMBIGUOUS_FORMATS = {
    "card": ("4###############", "5### #### #### ####", "4###-####-####-####"),
    "phone": ("%#########", "%##-####", "0%## #######", "+%% %## ###", "%##.%##.####"),
}
# Hard negatives: dates, times, versions, amounts, ISBNs, hashes, MAC addresses and lists of numbers.
NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "19##-20##",
    "(19##) %##-%##",
    "1#:3#:4#",
    "%.#.%##.%###",
    "9##.%#.3##.%#",
    "% ### ###",
    "%## ### ### ###",
    "%####.##",
    "0.################",
    "978-#-###-#####-#",
    "%######",
    "%####################",
    "~~~a################f~~~",
    "~~:~~:~~:~~:~~:~~",
    "%# %# %# %# %# %# %# %#",
    "19## 19## 20## 20##",
    "+%#.#",
)
# Separators between a cue word and its value, and suffixes appended to the value.
SEPARATORS = (" ", ": ", " number ", " is ", " no. ")
SUFFIXES = ("", ".", ", thanks", " today", " 11/28")


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 40, seed: int = 0
) -> DataFrame:
    """Generate texts with labelled ``spans``: ``per_template`` per format and prefix type (cue, non-PII or neutral)."""
    templates = [
        (fmt, " ".join(prefixes), pii_type)
        for fmt, prefixes, pii_type in _build_templates()
    ]
    exploded_templates = F.explode(
        F.from_json(F.lit(json.dumps(templates)), "array<array<string>>")
    )
    examples = spark.range(per_template, numPartitions=1).select(
        "id", exploded_templates.alias("template")
    )

    def random_choice(options: Column, *salt: Column) -> Column:
        return options[
            F.pmod(F.hash(F.lit(seed), "id", "template", *salt), F.size(options))
        ]

    def fill_placeholder(char: Column, index: Column) -> Column:
        choices = F.coalesce(
            *(
                F.when(char == placeholder, charset)
                for placeholder, charset in PLACEHOLDERS.items()
            ),
            char,
        )
        return random_choice(F.split(choices, ""), index)

    fmt, prefixes, pii_type = (F.col("template")[i] for i in range(3))
    examples = examples.select(
        pii_type.alias("kind"),
        F.concat(
            random_choice(F.split(prefixes, " "), F.lit("lead")),
            random_choice(F.lit(list(SEPARATORS)), F.lit("joint")),
        ).alias("lead"),
        F.array_join(F.transform(F.split(fmt, ""), fill_placeholder), "").alias(
            "value"
        ),
        random_choice(F.lit(list(SUFFIXES)), F.lit("ending")).alias("ending"),
    )
    check_digit = F.pmod(
        -luhn_remainder(F.concat(extract_digits(F.col("value")), F.lit("0"))), 10
    ).cast("string")
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return examples.select(
        F.concat("lead", F.replace("value", F.lit("!"), check_digit), "ending").alias(
            "text"
        ),
        F.array_compact(F.array(F.when(F.isnotnull("kind"), span))).alias("spans"),
    )


def _build_templates() -> list[tuple[str, tuple[str, ...], str | None]]:
    """Return (format, prefix words, PII type) tuples. The type is None for negative examples."""
    neutral_words = ("see", "with", "and", "this")
    all_cues = sum(CUE_WORDS.values(), ())
    templates = [
        (fmt, prefixes, None)
        for fmt in NON_PII_FORMATS
        for prefixes in (neutral_words, NON_PII_WORDS + all_cues[::4])
    ]
    for pii_type, cues in CUE_WORDS.items():
        for fmt in UNAMBIGUOUS_FORMATS[pii_type]:
            templates += [
                (fmt, cues, pii_type),
                (fmt, neutral_words, pii_type),
                (fmt, NON_PII_WORDS, None),
            ]
        for fmt in AMBIGUOUS_FORMATS.get(pii_type, ()):
            templates += [
                (fmt, cues, pii_type),
                (fmt, neutral_words, None),
                (fmt, NON_PII_WORDS, None),
            ]
    return templates
