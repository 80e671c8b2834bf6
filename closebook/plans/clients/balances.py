"""Running balances and nightly P&L history per account.

The account history is pre-aggregated to one row per account and date, so the number of snapshot
dates bounds each window partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct, when

from closebook.functions.accounts import lifetime_pnl
from closebook.functions.clock import lag_by_days
from closebook.functions.ledger import booked_amount, is_trade_or_cash, is_closed
from closebook.functions.money import cast_decimals_to_double, to_decimal, coalesce_zero
from closebook.operators.scan import row_count, with_window_aggregates, sum_of
from closebook.rules import PERIOD_DAYS
from closebook.sources.book import Book, Source
from closebook.sources.history import DATE


def account_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each login's balance after each closed trade or cash row, in account currency."""
    entries = (
        Book.of(spark, source)
        .trades.filter(is_trade_or_cash() & is_closed())
        .withColumn("amount", booked_amount())
        .select("ticket", "login", "closing_time", to_decimal("amount").alias("amount"))
    )
    balances = with_window_aggregates(
        entries,
        keys=["login"],
        order=["closing_time", "ticket"],
        line_number=row_count(),
        balance=sum_of(coalesce_zero("amount")),
    )
    return cast_decimals_to_double(
        balances.select("ticket", "login", "line_number", "amount", "balance")
    )


def _nightly_pnl(book: Book) -> DataFrame:
    """Return lifetime `pnl` per login and date, taking the maximum across duplicate snapshots."""
    return book.account_history.groupBy("login", DATE).agg(
        F.max(lifetime_pnl()).alias("pnl")
    )


def account_period_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's P&L change over 1, 7, 15 and 30 days as of every snapshot date."""
    changes = {
        f"{period.lower()}_change": col("pnl")
        - lag_by_days("pnl", days, ["login"], DATE)
        for period, days in PERIOD_DAYS.items()
    }
    return cast_decimals_to_double(
        _nightly_pnl(Book.of(spark, source)).withColumns(changes)
    )


def account_drawdown(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's maximum drawdown in lifetime P&L and its recovery date."""
    pnl_history = _nightly_pnl(Book.of(spark, source)).filter(isnotnull("pnl"))
    window = Window.partitionBy("login")
    # The minimum of struct(-pnl, date) is the highest P&L, with ties broken by earliest date.
    peak = F.min(struct((-col("pnl")).alias("minus_pnl"), DATE)).over(
        window.orderBy(DATE)
    )
    change_from_peak = (col("pnl") + col("peak.minus_pnl")).alias("change")
    trough = F.min(struct(change_from_peak, DATE, "peak")).over(window)
    is_recovered = expr(f"{DATE} > trough.{DATE} AND pnl >= -trough.peak.minus_pnl")
    summary = (
        pnl_history.withColumn("peak", peak)
        .withColumn("trough", trough)
        .groupBy("login", "trough")
        .agg(
            count("*").alias("night_count"),
            F.min(when(is_recovered, col(DATE))).alias("recovery_date"),
        )
    )
    has_drawdown = col("trough.change") < 0
    return summary.select(
        "login",
        "night_count",
        F.abs("trough.change").cast("double").alias("max_drawdown"),
        when(has_drawdown, col(f"trough.peak.{DATE}")).alias("peak_date"),
        when(has_drawdown, col(f"trough.{DATE}")).alias("trough_date"),
        when(has_drawdown, col("recovery_date")).alias("recovery_date"),
    )
