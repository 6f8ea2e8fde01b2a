"""String comparison and key-building helpers.

Source systems use inconsistent casing for statuses, flags and names, so those are compared case-insensitively.
Whitespace is always significant, and ids are always compared exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsmetrics.functions.columns import ColumnOrName, as_column


def ci_in(column: ColumnOrName, *values: str) -> Column:
    """Check whether the string is in ``values``, ignoring case. Return null for null input."""
    return F.lower(column).isin([value.lower() for value in values])


def ci_like(column: ColumnOrName, pattern: Column | str) -> Column:
    """Match the whole string against a LIKE pattern, ignoring case. Return null if either is null.

    ``%`` matches any sequence of characters and ``_`` matches a single character. Wildcards cannot be
    escaped: backslashes are treated as literals.
    """
    return F.ilike(column, F.replace(F.lit(pattern), F.lit("\\"), F.lit("\\\\")))


def map_labels(column: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Look up the string in ``labels``, ignoring case. Return null for unmapped values."""
    return F.coalesce(
        *[F.when(ci_in(column, value), label) for value, label in labels.items()]
    )


def composite_key(*parts: ColumnOrName, separator: str = "|") -> Column:
    """Concatenate the parts with ``separator``. Null parts become empty strings, so their separators are kept."""
    return F.concat_ws(
        separator,
        *[F.coalesce(as_column(part).cast("string"), F.lit("")) for part in parts],
    )


def source_key(source: int, column: ColumnOrName) -> Column:
    """Build a warehouse id by prefixing the source system code, such as ``5~6021``, or ``5~`` for a null id."""
    return composite_key(F.lit(source), column, separator="~")
