"""Jobs that write deduplicated and compacted copies of the account history, leaving it intact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_set,
    count,
    date_sub,
    inline,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.types import DateType, LongType, StructField, StructType

from closebook.operators.joins import skew_join
from closebook.operators.rows import repeat_rows
from closebook.sources.book import Book, Source
from closebook.sources.history import DATE
from closebook.sources.schemas import ACCOUNT_HISTORY
from closebook.sources.versioned import VersionedTable
from closebook.sources.workspace import resolve_store

_STATEMENT_KEY = ["login", DATE]
_STATEMENT_FIELDS = [field for field in ACCOUNT_HISTORY if field.name != DATE]


def repaired_table(spark: SparkSession, store: str) -> VersionedTable:
    """Return the table of statements deduplicated by date and account, with `rows_dropped`."""
    schema = StructType(list(ACCOUNT_HISTORY)).add("rows_dropped", LongType())
    return VersionedTable(spark, f"{store}/account_history_repaired", schema)


def dropped_table(spark: SparkSession, store: str) -> VersionedTable:
    """Return the table of statements removed by deduplication, one row per dropped copy."""
    return VersionedTable(spark, f"{store}/account_history_dropped", ACCOUNT_HISTORY)


def periods_table(spark: SparkSession, store: str) -> VersionedTable:
    """Return the table of statements with the date ranges over which they were unchanged."""
    validity_fields = [
        StructField(name, DateType()) for name in ("valid_from", "valid_to")
    ]
    schema = StructType(validity_fields + _STATEMENT_FIELDS)
    return VersionedTable(spark, f"{store}/account_history_periods", schema)


def account_history_repair(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Deduplicate the account history by date and account, and store the result.

    Duplicates come from repeated nightly runs. Run order is not recorded, so the entire statement
    with the highest equity is kept. The others are written to a separate table.
    """
    history_df = Book.of(spark, source).account_history
    store = resolve_store(spark, store)
    other_cols = [
        name for name in history_df.columns if name not in (*_STATEMENT_KEY, "equity")
    ]
    payload = struct("equity", *other_cols)

    table = repaired_table(spark, store)
    table.replace(
        history_df.groupBy(*_STATEMENT_KEY)
        .agg(F.max(payload).alias("kept"), (count("*") - 1).alias("rows_dropped"))
        .select(*_STATEMENT_KEY, "kept.*", "rows_dropped")
    )
    deduped_df = table.read()

    duplicate_keys_df = deduped_df.filter("rows_dropped > 0").select(
        *_STATEMENT_KEY, payload.alias("kept")
    )
    # Salt with the input partition ID too, since nothing else distinguishes exact duplicates.
    salt_cols = [*history_df.columns, spark_partition_id()]
    drop_counts_df = (
        skew_join(history_df, duplicate_keys_df, _STATEMENT_KEY, salt_cols)
        .groupBy(*history_df.columns, (payload == col("kept")).alias("is_kept"))
        .count()
        .selectExpr(*history_df.columns, "count - IF(is_kept, 1, 0) AS copies")
    )
    dropped_table(spark, store).replace(repeat_rows(drop_counts_df, "copies"))
    return deduped_df.select(DATE, "login", "equity", "deposits", "rows_dropped")


def account_history_periods(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Collapse identical statements on consecutive dates into date ranges, and store the result.

    Expanding the ranges reproduces the distinct rows of the account history.
    """
    history_df = Book.of(spark, source).account_history
    # Put login first: Spark sorts by the grouping keys, and numbers sort much faster than strings.
    group_cols = [
        "login",
        *(name for name in history_df.columns if name not in _STATEMENT_KEY),
    ]
    # The size of each collected array is bounded by the number of dates in the history.
    dates_df = history_df.groupBy(*group_cols).agg(
        sort_array(collect_set(DATE)).alias("nights")
    )

    def find_boundary_dates(offset_days: int) -> Column:
        shifted = transform("nights", lambda day: date_sub(day, offset_days))
        return array_except("nights", shifted)

    ranges = arrays_zip(
        find_boundary_dates(-1).alias("valid_from"),
        find_boundary_dates(1).alias("valid_to"),
    )
    table = periods_table(spark, resolve_store(spark, store))
    table.replace(dates_df.select(inline(ranges), *group_cols))
    return table.read()
