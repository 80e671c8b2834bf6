"""Audits of the history tables and manually maintained tables, none of which has a primary key."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
)

from closebook.functions.clock import today
from closebook.functions.money import cast_decimals_to_double, exact_sum, coalesce_zero
from closebook.operators.rows import union_by_name
from closebook.rules import SEGMENT
from closebook.sources.book import Book, Source
from closebook.sources.history import DATE

INTENDED_KEYS = {
    "instruments": ("symbol",),
    "account_mappings": ("login",),
    "account_history": (DATE, "login"),
    "segment_history": (DATE, *SEGMENT),
}


def repeated_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys, which inflate reported amounts.

    `distinct_rows` is 1 when the rows sharing a key are exact duplicates.
    """
    book = Book.of(spark, source)

    def find_duplicate_keys(table: str, keys: tuple[str, ...]) -> DataFrame:
        df = book.table(table).dropna(subset=list(keys))
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(*keys)
            .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
            .filter("row_count > 1")
            .select(
                lit(table).alias("table_name"),
                concat_ws("|", *(col(key).cast("string") for key in keys)).alias(
                    "key_text"
                ),
                "row_count",
                "distinct_rows",
            )
        )

    return union_by_name(
        find_duplicate_keys(table, keys) for table, keys in INTENDED_KEYS.items()
    )


def history_calendar_check(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """List each history table's dates before `as_of`, showing missed and duplicate job runs."""
    as_of = as_of or today()
    book = Book.of(spark, source)

    def count_by_date(name: str) -> DataFrame:
        table = f"{name}_history"
        return (
            book.table(table)
            .filter(col(DATE) < as_of)
            .groupBy(*INTENDED_KEYS[table])
            .count()
            .groupBy(lit(name).alias("history_name"), col(DATE).alias("stored_date"))
            .agg(
                F.sum("count").alias("row_count"),
                count("*").alias("key_count"),
                count_if(col("count") > 1).alias("repeated_keys"),
            )
        )

    # Fill gaps by exploding each stored date into itself and the missing dates that follow it.
    date_window = Window.partitionBy("history_name").orderBy("stored_date")
    next_stored_date = lead("stored_date").over(date_window)
    gap_end = coalesce(date_sub(next_stored_date, 1), lit(as_of - timedelta(days=1)))
    is_missing = col(DATE) != col("stored_date")
    count_cols = ("row_count", "key_count", "repeated_keys")
    return (
        union_by_name(map(count_by_date, ("account", "segment")))
        .withColumn("gap_end", gap_end)
        .withColumn(DATE, explode(sequence("stored_date", "gap_end")))
        .select(
            "history_name",
            DATE,
            *(
                when(is_missing, 0).otherwise(col(name)).alias(name)
                for name in count_cols
            ),
            is_missing.alias("is_missing"),
        )
    )


def history_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile stored account statements with stored segment totals on dates present in both.

    Duplicate rows are counted, as in the live reports, so a duplicate run shows as a mismatch.
    """
    book = Book.of(spark, source)

    def sum_pnl(
        df: DataFrame, prefix: str, left_col: str, sign: int, right_col: str
    ) -> DataFrame:
        both_present = isnotnull(left_col) & isnotnull(right_col)
        pnl = exact_sum(left_col, both_present) + sign * exact_sum(
            right_col, both_present
        )
        return df.groupBy(DATE, *SEGMENT).agg(
            count("*").alias(f"{prefix}_rows"), pnl.alias(f"{prefix}_pnl")
        )

    account_totals = sum_pnl(book.account_history, "account", "equity", -1, "deposits")
    segment_totals = sum_pnl(
        book.segment_history, "segment", "closed_pnl", 1, "open_pnl"
    )
    combined_totals = (
        union_by_name([account_totals, segment_totals])
        .groupBy(DATE, *SEGMENT)
        .agg(
            *(
                coalesce_zero(F.max(name)).alias(name)
                for name in ("account_rows", "segment_rows")
            ),
            *(F.max(name).alias(name) for name in ("account_pnl", "segment_pnl")),
        )
    )
    window = Window.partitionBy(DATE)
    in_both = (F.max("account_rows").over(window) > 0) & (
        F.max("segment_rows").over(window) > 0
    )
    return cast_decimals_to_double(
        combined_totals.withColumn("in_both", in_both)
        .filter("in_both")
        .drop("in_both")
        .withColumn("difference", col("account_pnl") - col("segment_pnl"))
    )
