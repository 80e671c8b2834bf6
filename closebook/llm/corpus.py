"""DataFrame utilities shared by the corpus operators."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    translate,
    xxhash64,
)

from closebook.sources.workspace import materialize, materialize_and_measure

# Intermediate tables can be as large as the corpus, so compress them with zstd and clean up their
# shuffle files as soon as they are written. Keep the Arrow batches sent to Python workers small.
_STORE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(
    spark: SparkSession, directory: str | os.PathLike, name: str
) -> DataFrame:
    """Read the table stored at `<directory>/<name>.parquet`."""
    return spark.read.parquet(f"{os.fspath(directory)}/{name}.parquet")


def valid_utf8_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8 text, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a non-null key that distinguishes rows with the same `doc_id` but different text."""
    return struct(doc_id(), xxhash64(valid_utf8_text()).alias("text_hash")).alias(
        "row_key"
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table on shared storage and return that table."""
    with _override_store_settings(df.sparkSession):
        return materialize(df)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute `aggregates` in the same pass. Null metrics default to 0."""
    with _override_store_settings(df.sparkSession):
        materialized_df, metrics = materialize_and_measure(df, **aggregates)
    return materialized_df, {name: value or 0 for name, value in metrics.items()}


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `df` to a large lookup table, salting the join key to handle skew.

    Each key's rows are distributed across all tasks by a hash of `salt_by`. A lookup row is
    replicated only for the salts that occur with its key, so rare keys add no overhead. `df` is
    scanned twice.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


@contextmanager
def _override_store_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in _STORE_SETTINGS}
    for name, value in _STORE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
