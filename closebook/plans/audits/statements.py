"""Reconciliation of stored nightly statements with the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, isnotnull, unix_date

from closebook.functions.clock import DAY
from closebook.functions.ledger import (
    booked_amount,
    is_trade_or_cash,
    is_closed,
    statement_bucket,
)
from closebook.functions.money import (
    MONEY,
    cast_decimals_to_double,
    to_decimal,
    exact_sum,
    is_material,
    coalesce_zero,
)
from closebook.operators.rows import union_by_name
from closebook.rules import ACCOUNT_SNAPSHOT_TIME
from closebook.sources.book import Book, Source
from closebook.sources.history import DATE
from closebook.sources.schemas import CASH_BUCKETS

# Open trades are excluded because their historical values cannot be reconstructed.
CHECKED_BUCKETS = [*CASH_BUCKETS, "close_trade_totals"]


def statement_ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored statement buckets that differ from the ledger, with their late-booked amounts.

    For duplicate statements, the value farthest from the ledger is reported. Both sides are
    pre-aggregated by account, bucket and date, so the number of dates bounds each window partition.
    """
    book = Book.of(spark, source)
    stored_amounts = (
        book.account_history.unpivot(
            ["login", DATE], CHECKED_BUCKETS, "bucket", "stored"
        )
        .filter("stored IS NOT NULL")
        .groupBy("login", "bucket", DATE)
        .agg(F.min("stored").alias("low"), F.max("stored").alias("high"))
        .withColumn("night", unix_date(DATE))
    )
    cumulative_window = Window.partitionBy("login", "bucket").orderBy("night")
    running_totals = {
        name: coalesce_zero(F.sum(name).over(cumulative_window)).cast(MONEY)
        for name in ("ledger_amount", "late_amount")
    }
    comparison = (
        union_by_name([stored_amounts, _aggregate_nightly_movements(book.trades)])
        .withColumns(running_totals)
        .filter(isnotnull(DATE))
        .withColumns({"low": to_decimal("low"), "high": to_decimal("high")})
        .withColumn(
            "stored_amount", expr("IF(low + high >= 2 * ledger_amount, high, low)")
        )
        .withColumn("difference", expr("stored_amount - ledger_amount"))
    )
    return cast_decimals_to_double(comparison.filter(is_material("difference"))).select(
        DATE,
        "login",
        "bucket",
        "stored_amount",
        "ledger_amount",
        "difference",
        "late_amount",
    )


def _aggregate_nightly_movements(trades: DataFrame) -> DataFrame:
    """Sum ledger and late-booked movements by login, bucket and snapshot day.

    A row takes effect from the first snapshot at or after its closing time, and counts as late
    until the first snapshot at or after its record time.
    """

    def ceil_to_snapshot_day(time_col: str) -> Column:
        return ceil((col(time_col) - ACCOUNT_SNAPSHOT_TIME) / DAY)

    effective_day = ceil_to_snapshot_day("closing_time").alias("closed")
    recorded_day = greatest(ceil_to_snapshot_day("record_time"), effective_day).alias(
        "written"
    )
    return (
        trades.filter(is_trade_or_cash() & is_closed())
        .withColumn("amount", booked_amount())
        .groupBy(
            "login", statement_bucket().alias("bucket"), effective_day, recorded_day
        )
        .agg(exact_sum("amount").alias("amount"))
        .selectExpr(
            "login",
            "bucket",
            "stack(2, closed, amount, amount, written, NULL, -amount) AS (night, counted, late)",
        )
        .groupBy("login", "bucket", "night")
        .agg(
            F.sum("counted").alias("ledger_amount"), F.sum("late").alias("late_amount")
        )
    )
