"""Daily P&L changes and monthly cash flows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, trunc

from closebook.functions.clock import lag_by_days, utc_month
from closebook.functions.ledger import flow_kind, is_cash, is_closed
from closebook.functions.money import cast_decimals_to_double, to_decimal, exact_sum
from closebook.plans.enrich import join_real_accounts
from closebook.rules import SEGMENT
from closebook.sources.book import Book, Source
from closebook.sources.history import DATE


def segment_daily_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and month-to-date broker P&L per segment from snapshots of lifetime totals.

    Daily P&L is null if the previous day's snapshot is missing. Duplicate snapshots are
    deduplicated by keeping the highest total.
    """
    daily_totals = (
        Book.of(spark, source)
        .segment_history.groupBy(DATE, *SEGMENT)
        .agg(
            F.max(to_decimal("closed_pnl") + to_decimal("open_pnl")).alias(
                "client_total"
            )
        )
    )
    daily_pnl = lag_by_days("client_total", 1, SEGMENT, DATE) - col("client_total")
    month_to_date_window = Window.partitionBy(*SEGMENT, trunc(DATE, "month")).orderBy(
        DATE
    )
    return cast_decimals_to_double(
        daily_totals.withColumn("broker_day_pnl", daily_pnl).withColumn(
            "broker_month_pnl", F.sum("broker_day_pnl").over(month_to_date_window)
        )
    )


def monthly_cash_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Sum deposits, withdrawals, bonuses and adjustments by kind, month, regulator and currency."""
    book = Book.of(spark, source)
    account_flows = (
        book.trades.filter(is_cash() & is_closed() & isnotnull("profit"))
        .groupBy(
            "login",
            utc_month("closing_time").alias("closing_month"),
            flow_kind().alias("flow_kind"),
        )
        .agg(count("*").alias("row_count"), exact_sum("profit").alias("amount"))
    )
    partition_cols = ["regulator", "currency", "flow_kind"]
    running_window = Window.partitionBy(*partition_cols).orderBy("closing_month")
    return cast_decimals_to_double(
        join_real_accounts(account_flows, book)
        .groupBy("closing_month", *partition_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("account_count"),
            F.sum("amount").alias("amount"),
        )
        .withColumn("amount_to_date", F.sum("amount").over(running_window))
    )
