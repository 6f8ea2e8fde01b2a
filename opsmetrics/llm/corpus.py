"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with all of its columns."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def sanitize_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        doc_id(),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``row_key`` and semi-join to the single-column ``keys``, shuffling the text only once."""
    key_col = unique_column_name(docs, "row")
    # Persisted keys have nullable fields. Cast up front, as an implicit cast in the join would add a second shuffle.
    deduplicated = docs.withColumn(
        key_col, row_key().cast(keys.schema[0].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(keys.toDF(key_col), key_col, "left_semi").drop(key_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_minimum(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the minimum ``value`` per non-null ``key`` as column ``name``. Groups are salted by value to handle skew."""
    salt = unique_column_name(df, "salt")
    salted = df.withColumn(salt, F.pmod(F.xxhash64(value), get_shuffle_partitions(df)))
    minima = salted.groupBy(key, salt).agg(F.min(value).alias(name))
    return salted.join(
        minima.withColumn(name, F.min(name).over(Window.partitionBy(key))), [key, salt]
    ).drop(salt)
