"""Realised trading P&L over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    explode,
    grouping,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    pmod,
    timestamp_seconds,
    trunc,
    when,
)

from closebook.functions.clock import (
    DAY,
    ceil_epoch_seconds,
    time_bucket,
    to_trading_epoch,
    utc_date,
    utc_month,
)
from closebook.functions.ledger import is_closed, is_trade, is_amount_missing
from closebook.functions.money import MONEY, coalesce_zero, to_eur
from closebook.functions.quotes import is_usable_quote, quote
from closebook.operators.rows import fill_range, union_by_name
from closebook.plans.enrich import (
    join_live_rates,
    aggregate_net_by_currency,
    aggregate_pnl_by_account,
    aggregate_pnl_by_currency,
)
from closebook.rules import SEGMENT, TRADING_DAY_START
from closebook.sources.book import Book, Source

STEP_SECONDS = 15 * 60
STEPS_PER_DAY = DAY // STEP_SECONDS
SUBTOTAL = "*"


def segment_pnl_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of realised client P&L in EUR by month and segment, labelling subtotals "*".

    An account belongs to one segment but can span many months, so only the month is rolled up per
    account. Account counts are then additive across segments, which avoids a distinct count.
    """
    book = Book.of(spark, source)
    closed_trades = book.trades.filter(is_trade() & is_closed())
    measures = [
        F.sum(name).alias(name) for name in ("trade_count", "account_count", "pnl_eur")
    ]
    cube = (
        aggregate_pnl_by_account(
            closed_trades.withColumn("month", utc_month("closing_time")), book, "month"
        )
        .withColumn("month", explode(array("month", lit(None))))
        .groupBy("login", "month", *SEGMENT)
        .agg(*(F.sum(name).alias(name) for name in ("trade_count", "pnl_eur")))
        .withColumn("account_count", lit(1))
        .groupBy("month", *SEGMENT)
        .agg(*measures)
        .cube("month", *SEGMENT)
        .agg(*measures, grouping("month").alias("months_merged"))
        .filter("months_merged = 0")
        .withColumn("closing_month", date_format("month", "yyyy-MM"))
    )
    return cube.select(
        *(
            coalesce(name, lit(SUBTOTAL)).alias(name)
            for name in ("closing_month", *SEGMENT)
        ),
        "trade_count",
        "account_count",
        coalesce_zero("pnl_eur").alias("pnl_eur"),
    )


def intraday_pnl_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return realised broker P&L in EUR per 15-minute bucket, with trading-day running totals."""
    book = Book.of(spark, source)
    trading_epoch = to_trading_epoch("closing_time")
    closed_trades = book.trades.filter(is_trade() & is_closed()).withColumns(
        {
            "day": time_bucket(trading_epoch, DAY),
            "step": time_bucket(pmod(trading_epoch, DAY), STEP_SECONDS) + 1,
        }
    )
    step_totals = (
        aggregate_pnl_by_currency(closed_trades, book, "day", "step")
        .groupBy("day", "step")
        .agg(
            F.sum("trade_count").alias("trade_count"), F.sum("pnl_eur").alias("pnl_eur")
        )
    )
    step_pnl = 0 - coalesce_zero("pnl_eur")
    step_end = col("day") * DAY + TRADING_DAY_START + col("step") * STEP_SECONDS
    return fill_range(step_totals, ["day"], "step", lit(1), lit(STEPS_PER_DAY)).select(
        date_from_unix_date(col("day").cast("int")).alias("trading_day"),
        timestamp_seconds(step_end).alias("step_end"),
        coalesce_zero("trade_count").alias("trade_count"),
        step_pnl.alias("step_pnl"),
        F.sum(step_pnl)
        .over(Window.partitionBy("day").orderBy("step"))
        .alias("running_pnl"),
    )


def realised_pnl_at_closing_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly realised P&L per currency at each trade's closing-time rate and at today's.

    The difference shows how much today's rates distort historical P&L. Trades closed before their
    currency's first quote are counted as unpriced and excluded from both amounts.

    Trades and quotes are pre-aggregated per second and matched within each day. Trades closed
    before the day's first quote are summed and converted at the last quote of an earlier day.
    """
    book = Book.of(spark, source)
    currency_window = Window.partitionBy("currency").orderBy("day")
    opening_rate = last("last_rate", ignorenulls=True).over(
        currency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_opening_rate = isnotnull("opening_rate")
    monthly_pnl = (
        _aggregate_daily_pricing(book)
        .withColumn("opening_rate", opening_rate)
        .groupBy(trunc("day", "month").alias("closing_month"), "currency")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            coalesce_zero(F.sum(when(~has_opening_rate, col("early_count")))).alias(
                "unpriced_count"
            ),
            _null_safe_sum("later_eur", to_eur("early_net", "opening_rate")).alias(
                "pnl_at_closing"
            ),
            _null_safe_sum("later_net", when(has_opening_rate, col("early_net"))).alias(
                "net"
            ),
        )
        .filter("trade_count > 0")
    )
    return join_live_rates(monthly_pnl, book).select(
        "closing_month",
        "currency",
        "trade_count",
        "unpriced_count",
        "pnl_at_closing",
        to_eur("net").alias("pnl_at_live"),
    )


def _null_safe_sum(left: str, right: Column) -> Column:
    return F.sum(coalesce(col(left) + right, left, right))


def _aggregate_daily_pricing(book: Book) -> DataFrame:
    """Return the last rate and trade totals per currency and day, split at the first quote."""
    closed_trades = book.trades.filter(is_trade() & is_closed() & ~is_amount_missing())
    events = union_by_name(
        [
            aggregate_net_by_currency(closed_trades, book, "closing_time"),
            _rates_by_second(book),
        ]
    )
    # Quotes have a null trade_count, so they sort before trades in the same second.
    day_window = Window.partitionBy("day", "currency").orderBy(
        "closing_time", "trade_count"
    )
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_before_first_quote = isnull("rate")
    return (
        events.withColumn("day", utc_date("closing_time"))
        .withColumn("rate", last("fx_to_eur", ignorenulls=True).over(running_window))
        .groupBy("day", "currency")
        .agg(
            max_by("rate", "closing_time").alias("last_rate"),
            F.sum("trade_count").alias("trade_count"),
            F.sum(when(is_before_first_quote, col("trade_count"))).alias("early_count"),
            F.sum(when(is_before_first_quote, col("net")))
            .cast(MONEY)
            .alias("early_net"),
            F.sum(when(~is_before_first_quote, col("net")))
            .cast(MONEY)
            .alias("later_net"),
            F.sum(to_eur("net", "rate")).alias("later_eur"),
        )
    )


def _rates_by_second(book: Book) -> DataFrame:
    """Return the latest usable rate per currency and second, effective from `closing_time`."""
    return (
        book.rate_ticks.filter(is_usable_quote())
        .groupBy("currency", ceil_epoch_seconds("quoted_at").alias("closing_time"))
        .agg(F.max(quote())["fx_to_eur"].alias("fx_to_eur"))
    )
