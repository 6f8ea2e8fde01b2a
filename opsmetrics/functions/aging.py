"""Aging buckets for receivables and denials reporting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsmetrics.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bucket:
    """An inclusive integer range, with no upper bound if ``high`` is None."""

    low: int
    high: int | None = None

    @property
    def label(self) -> str:
        """The report label, such as ``31-60`` or ``121+``."""
        return f"{self.low}+" if self.high is None else f"{self.low}-{self.high}"

    @property
    def suffix(self) -> str:
        """The column name suffix, such as ``31_60`` or ``121_plus``."""
        return f"{self.low}_plus" if self.high is None else f"{self.low}_{self.high}"

    def holds(self, column: ColumnOrName) -> Column:
        """Check whether the value falls within the bucket."""
        value = as_column(column)
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


# The standard aging ranges, in days.
AGE_BUCKETS = (
    Bucket(0, 30),
    Bucket(31, 60),
    Bucket(61, 90),
    Bucket(91, 120),
    Bucket(121),
)
UNKNOWN_AGE = "unknown"
# A balance is overdue once it is older than this many days.
OVERDUE_AFTER_DAYS = 90
OVERDUE_BUCKETS = tuple(
    bucket.label for bucket in AGE_BUCKETS if bucket.low > OVERDUE_AFTER_DAYS
)


def bucketize(
    column: ColumnOrName,
    buckets: Sequence[Bucket] = AGE_BUCKETS,
    otherwise: str | None = None,
) -> Column:
    """Return the label of the first matching bucket, or ``otherwise`` if none matches or the value is null."""
    labels = [F.when(bucket.holds(column), bucket.label) for bucket in buckets]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))
