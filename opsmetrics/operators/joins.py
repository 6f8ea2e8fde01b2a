"""Join operators.

Broadcast hints are applied only after a size check. All other joins are shuffled equi-joins unless
Spark auto-broadcasts one side, and adaptive query execution (AQE) splits their skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.columns import ColumnOrName, is_true, zero_if_null
from opsmetrics.functions.dates import to_day
from opsmetrics.operators.rows import union_all
from opsmetrics.sources.files import HadoopFileSystem

BROADCAST_MAX_BYTES = 16 * 1024 * 1024
BROADCAST_MAX_FILES = 64
# Data that is not file-backed is sized by its in-memory footprint, allowing TEXT_BYTES per ID or name.
BROADCAST_MAX_MEMORY = 64 * 1024 * 1024
TEXT_BYTES = 32


def broadcast_if_small(
    dimension: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Add a broadcast hint if the dimension's input files total at most ``max_bytes``.

    A dimension that is larger, or not file-backed, is returned unchanged and uses a shuffle join.
    The dimension may be filtered and aggregated, but should not have many more rows than its input files.
    """
    return (
        F.broadcast(dimension)
        if _files_within_limit(dimension, max_bytes)
        else dimension
    )


def broadcast_if_few_rows(df: DataFrame, rows: float) -> DataFrame:
    """Broadcast a table of IDs and numbers if its measured row count times estimated row width is within the limit."""
    row_bytes = 8 + sum(
        TEXT_BYTES if data_type == "string" else 8 for _, data_type in df.dtypes
    )
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_MAX_MEMORY else df


def lookup_join(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a dimension table. The default left join keeps unmatched rows, with null dimension columns.

    To suppress some matches without dropping their rows, filter the dimension rather than the result.
    """
    return df.join(
        broadcast_if_small(dimension), [on] if isinstance(on, str) else list(on), how
    )


def calendar_join(
    df: DataFrame, time_col: ColumnOrName, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Derive ``calendar_date`` from a date or timestamp column and join the calendar dimension on it."""
    return lookup_join(
        df.withColumn("calendar_date", to_day(time_col)), calendar, "calendar_date", how
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins.

    ``also`` is an additional join condition. Both sides are reshuffled, even if one was just aggregated
    by the same keys, which lets AQE split a skewed key on the other side.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    if also is not None:
        conditions.append(also)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    skewed: DataFrame, other: DataFrame, keys: Sequence[str], num_salts: int = 1024
) -> DataFrame:
    """Run an inner ``null_safe_join``, salting ``skewed`` to spread hot keys even when their input is small.

    AQE detects skew from input size, so it misses keys whose join output is far larger. Rows of ``other``
    are replicated only to the salts that occur for their key, so ordinary keys avoid needless replication.
    """
    salted = skewed.withColumn("_salt", F.pmod(F.xxhash64(*skewed.columns), num_salts))
    replicated = null_safe_join(other, salted.select(*keys, "_salt").distinct(), keys)
    return null_safe_join(replicated, salted, [*keys, "_salt"]).drop("_salt")


def skew_aware_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    extra_keys: Sequence[str] = (),
    also: Column | None = None,
) -> DataFrame:
    """Run a left ``null_safe_join`` to a file-backed table. ``key`` may be skewed, and a null ``key`` never matches.

    A small table is broadcast. Otherwise rows with a null key bypass the shuffle, and each key that would fill
    more than half a partition is salted in proportion to its row count. This avoids stragglers even without AQE.
    """
    keys = [key, *extra_keys]
    valid_lookup = lookup.filter(F.isnotnull(key))
    if _files_within_limit(lookup, BROADCAST_MAX_BYTES):
        return null_safe_join(df, F.broadcast(valid_lookup), keys, "left", also)

    non_null = df.filter(F.isnotnull(key))
    max_salts = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = non_null.groupBy(key).count()
    salts = counts.select(
        key,
        F.ceil(F.col("count") * max_salts / counts.agg(F.sum("count")).scalar()).alias(
            "_salts"
        ),
    )
    # Safe to broadcast: fewer than ``max_salts`` keys can exceed the skew threshold.
    hot_keys = F.broadcast(salts.filter(F.col("_salts") > 1))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = non_null.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated = valid_lookup.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = null_safe_join(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], "left", also
    )
    return union_all(df.filter(F.isnull(key)), joined.drop("_salt"))


def effective_date_join(
    df: DataFrame,
    spans: DataFrame,
    on: str,
    date_col: str,
    range_cols: tuple[str, str],
    also: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join each row to the ``spans`` with the same key whose inclusive date range contains ``date_col``.

    Null keys, dates and bounds never match. A row within several ranges appears once per match.
    ``also`` is an additional join condition. Every row is compared with every range for its key, so one
    side must have a bounded row count per key; see ``lookup_distinct_keys``.
    """
    start, end = range_cols
    in_range = F.col(date_col).between(F.col(start), F.col(end))
    return null_safe_join(
        df,
        spans.filter(F.isnotnull(on)),
        [on],
        how,
        in_range if also is None else in_range & also,
    )


def lookup_distinct_keys(
    df: DataFrame, keys: Sequence[str], lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an expensive lookup once per distinct key and left-join the results back to ``df``.

    ``lookup_fn`` receives the distinct ``keys`` and returns them with additional columns. A key that is skewed
    on both sides of the lookup then costs the sum of the two row counts instead of their product.
    """
    return null_safe_join(df, lookup_fn(df.select(*keys).distinct()), keys, "left")


def with_membership_flag(df: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Add a boolean column indicating whether the row has a match in ``members``, on all columns of ``members``.

    The comparison is null-safe, and duplicates in ``members`` do not fan out rows.
    """
    flags = members.distinct().withColumn(name, F.lit(True))
    return null_safe_join(df, flags, members.columns, "left").withColumn(
        name, is_true(F.col(name))
    )


def null_aware_in(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    size: str,
) -> DataFrame:
    """Add SQL's three-valued ``value IN (members with the same keys)`` as column ``name``.

    The result is false if there are no members, true on a match, null if a null on either side could hide a
    match, and false otherwise. Negate it for ``NOT IN``. Column ``size`` holds the member count. Unlike
    Spark's built-in null-aware anti join, this does not require broadcasting ``members``.
    """
    group_stats = members.groupBy(*keys).agg(
        F.count("*").alias(size), F.bool_or(F.isnull(value)).alias("_has_null")
    )
    non_null_members = members.filter(F.col(value).isNotNull()).select(*keys, value)
    is_member = (
        F.when(F.col(size).isNull(), False)
        .when(F.col("_matched"), True)
        .when(F.col(value).isNotNull() & ~F.col("_has_null"), False)
    )
    return (
        with_membership_flag(
            null_safe_join(df, group_stats, keys, "left"), non_null_members, "_matched"
        )
        .withColumns({name: is_member, size: zero_if_null(size)})
        .drop("_matched", "_has_null")
    )


def _files_within_limit(df: DataFrame, max_bytes: int) -> bool:
    paths = df.inputFiles()
    return (
        0 < len(paths) <= BROADCAST_MAX_FILES
        and sum(map(HadoopFileSystem(df.sparkSession).size_of_uri, paths)) <= max_bytes
    )
