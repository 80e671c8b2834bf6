"""Broker risk per instrument, including unlisted instruments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    expr,
    isnotnull,
    row_number,
    struct,
    when,
)

from closebook.functions.clock import DAY, time_bucket, to_trading_epoch
from closebook.functions.ledger import is_closed, is_open, is_trade
from closebook.functions.money import coalesce_zero
from closebook.plans.enrich import aggregate_pnl_by_account, aggregate_pnl_by_currency
from closebook.rules import BUY, SELL
from closebook.sources.book import Book, Source

# At 95% confidence, the tail is the worst 1/20 of days.
VAR_TAIL_DIVISOR = 20

_EXPOSURE_METRICS = ("trades", "volume")


def symbol_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return open volume, floating client P&L and the largest net position holder per symbol."""
    book = Book.of(spark, source)

    def sum_volume(cmd: int) -> Column:
        return coalesce_zero(F.sum(when(col("cmd") == cmd, col("volume"))))

    positions = aggregate_pnl_by_account(
        book.trades.filter(is_trade() & is_open() & isnotnull("symbol")),
        book,
        "symbol",
        buy_volume=sum_volume(BUY),
        sell_volume=sum_volume(SELL),
    ).withColumn("net_volume", col("buy_volume") - col("sell_volume"))
    largest_position = F.min(struct(-F.abs("net_volume"), "login", "net_volume"))
    return positions.groupBy("symbol").agg(
        F.sum("trade_count").alias("open_trades"),
        *(
            F.sum(name).alias(name)
            for name in ("buy_volume", "sell_volume", "net_volume")
        ),
        coalesce_zero(F.sum("pnl_eur")).alias("open_pnl_eur"),
        largest_position["login"].alias("top_login"),
        largest_position["net_volume"].alias("top_net_volume"),
    )


def symbol_value_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Compute historical 95% value at risk and expected shortfall of daily realised broker P&L.

    Losses are negative. Only days on which the symbol had a closed trade are included.
    """
    book = Book.of(spark, source)
    closed_trades = book.trades.filter(
        is_trade() & is_closed() & isnotnull("symbol")
    ).withColumn("day", time_bucket(to_trading_epoch("closing_time"), DAY))
    daily_pnl = (
        aggregate_pnl_by_currency(closed_trades, book, "symbol", "day")
        .groupBy("symbol", "day")
        .agg((0 - F.sum("pnl_eur")).alias("result"))
        .filter(isnotnull("result"))
    )
    symbol_window = Window.partitionBy("symbol")
    return (
        daily_pnl.withColumn(
            "place", row_number().over(symbol_window.orderBy("result"))
        )
        .withColumn("day_count", count("*").over(symbol_window))
        .filter(col("place") <= ceil(col("day_count") / VAR_TAIL_DIVISOR))
        .groupBy("symbol", "day_count")
        .agg(
            F.max("result").alias("var_95"),
            avg("result").alias("shortfall_95"),
            F.min("result").alias("worst_day_pnl"),
        )
    )


def peak_open_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent open trades and volume per symbol, and when each was first reached.

    A trade is open over the half-open interval [opening_time, closing_time). Peaks are computed
    within each day and then offset by the start-of-day exposure, which bounds each window
    partition to one row per second of a day or one row per day of the ledger.
    """
    trades = Book.of(spark, source).trades.filter(
        is_trade()
        & isnotnull("symbol")
        & (col("opening_time") > 0)
        & (is_open() | (col("closing_time") > col("opening_time")))
    )
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_peaks = _daily_peaks(trades).withColumns(
        {
            f"opening_{metric}": coalesce_zero(F.sum(metric).over(prior_days_window))
            for metric in _EXPOSURE_METRICS
        }
    )
    # Exclude seconds with no open trades. If there are any, they are at the day's minimum count.
    always_has_open_trades = col("opening_trades") + col("fewest") > 0

    def build_peak_aggs(metric: str) -> list[Column]:
        day_peak = when(always_has_open_trades, col(f"peak_{metric}")).otherwise(
            col(f"busy_{metric}")
        )
        peak = _earliest_peak(
            col(f"opening_{metric}") + day_peak["level"], day_peak["time"]
        )
        return [
            peak["level"].alias(f"peak_{metric}"),
            peak["time"].alias(f"peak_{metric}_time"),
        ]

    return daily_peaks.groupBy("symbol").agg(
        *build_peak_aggs("trades"), *build_peak_aggs("volume")
    )


def _daily_peaks(trades: DataFrame) -> DataFrame:
    """Return each metric's net change and earliest peak per symbol and day, relative to day start.

    The `busy_` peak excludes seconds in which the open trade count is at its daily minimum.
    """
    deltas = (
        trades.selectExpr(
            "symbol",
            "volume",
            "stack(2, opening_time, 1L, closing_time, -1L) AS (time, step)",
        )
        .filter("time > 0")
        .groupBy("symbol", "time")
        .agg(
            F.sum("step").alias("trades"), expr("sum(step * nvl(volume, 0)) AS volume")
        )
        .withColumn("day", time_bucket("time", DAY))
    )
    day_window = Window.partitionBy("day", "symbol").orderBy("time")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = deltas.withColumns(
        {
            f"open_{metric}": F.sum(metric).over(running_window)
            for metric in _EXPOSURE_METRICS
        }
    )

    def build_daily_aggs(metric: str) -> list[Column]:
        exposure = col(f"open_{metric}")
        time = col("time")
        return [
            F.sum(metric).alias(metric),
            _earliest_peak(exposure, time).alias(f"peak_{metric}"),
            _earliest_peak(when(col("is_busy"), exposure), time).alias(
                f"busy_{metric}"
            ),
        ]

    return (
        running_totals.withColumn(
            "is_busy", col("open_trades") > F.min("open_trades").over(full_day_window)
        )
        .groupBy("day", "symbol")
        .agg(
            F.min("open_trades").alias("fewest"),
            *build_daily_aggs("trades"),
            *build_daily_aggs("volume"),
        )
    )


def _earliest_peak(level: Column, time: Column) -> Column:
    """Aggregate to a struct holding the maximum non-null `level` and its earliest `time`."""
    return F.max(
        struct(level.alias("level"), (-time).alias("earliness"), time.alias("time"))
    )
