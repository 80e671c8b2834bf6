"""Intraday broker P&L. The broker is the counterparty, so its P&L is the negative of client P&L.

Client P&L is today's realised P&L plus the change in open P&L since the previous end-of-day (EOD)
snapshot.
"""

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closebook.functions.clock import to_epoch_seconds, today
from closebook.functions.ledger import (
    booked_amount,
    is_cash,
    is_live_adjustment,
    is_open,
    is_trade,
)
from closebook.functions.money import exact_sum, coalesce_zero, to_eur
from closebook.operators.rows import first_matching_label, union_by_name
from closebook.plans.enrich import join_live_rates, join_real_accounts
from closebook.rules import SEGMENT, TRADING_DAY_START
from closebook.sources.book import Book, Source

CLOSED_TODAY = "closed_today_pnl"
ADJUSTMENTS = "balance_transactions_pnl"
OPEN_NOW = "open_pnl_eur"
PREVIOUS_EOD_OPEN = "eod_open_pnl"
LIVE_PNL = "live_pnl_eur"
LEDGER_COMPONENTS = (CLOSED_TODAY, ADJUSTMENTS, OPEN_NOW)
PNL_METRICS = (*LEDGER_COMPONENTS, PREVIOUS_EOD_OPEN, LIVE_PNL)


def _component_filters(as_of: date, zone: str, day_start: int) -> dict[str, Column]:
    """Return the ledger filter for each component. "Today" has no upper time bound."""
    midnight = to_epoch_seconds(as_of, zone=zone)
    start = to_epoch_seconds(as_of, day_start, zone)
    booked_today = (col("closing_time") > midnight) & (col("record_time") > start)
    return {
        CLOSED_TODAY: is_trade() & (col("closing_time") > start),
        ADJUSTMENTS: is_cash() & booked_today & is_live_adjustment(),
        OPEN_NOW: is_trade() & is_open(),
    }


def compute_ledger_components(
    ledger: DataFrame,
    book: Book,
    as_of: date,
    zone: str = "UTC",
    component_names: Sequence[str] = LEDGER_COMPONENTS,
    weight: Column | int = 1,
    day_start: int = TRADING_DAY_START,
) -> DataFrame:
    """Aggregate ledger rows into the named components per segment, as unconverted decimals.

    A `weight` of -1 retracts a row's contribution.
    """
    filters = _component_filters(as_of, zone, day_start)
    postings = ledger.filter(
        reduce(operator.or_, (filters[name] for name in component_names))
    ).withColumns(
        {
            "component": live_component(as_of, zone, day_start),
            "amount": booked_amount() * weight,
        }
    )
    return sum_components(postings, book, component_names)


def live_component(
    as_of: date, zone: str = "UTC", day_start: int = TRADING_DAY_START
) -> Column:
    """Return the name of the component a ledger row belongs to, or null if none matches."""
    return first_matching_label(_component_filters(as_of, zone, day_start))


def sum_components(
    postings: DataFrame, book: Book, component_names: Sequence[str] = LEDGER_COMPONENTS
) -> DataFrame:
    """Sum the `amount` of real accounts' postings per segment, with one column per `component`."""
    component = col("component")
    account_totals = postings.groupBy("login").agg(
        *(
            exact_sum("amount", component == name).alias(name)
            for name in component_names
        )
    )
    return (
        join_real_accounts(account_totals, book)
        .groupBy(*SEGMENT)
        .agg(*(F.sum(name).alias(name) for name in component_names))
    )


def _read_previous_eod_open_pnl(book: Book, as_of: date) -> DataFrame:
    """Read the previous EOD open P&L per segment. If missing, all open P&L counts as today's."""
    snapshot = book.segment_history.filter(
        col("effective_date") == as_of - timedelta(days=1)
    )
    return snapshot.groupBy(*SEGMENT).agg(
        exact_sum("open_pnl").alias(PREVIOUS_EOD_OPEN)
    )


def _sum_components_in_eur(
    components: DataFrame,
    book: Book,
    group_keys: Sequence[str] = (),
    convert_adjustments: bool = False,
) -> DataFrame:
    """Sum each component by `group_keys` at today's rates, defaulting to 0."""

    def convert_component(name: str) -> Column:
        skip_conversion = name == ADJUSTMENTS and not convert_adjustments
        return col(name) if skip_conversion else to_eur(name)

    component_names = [
        name for name in components.columns if name not in (*SEGMENT, *group_keys)
    ]
    return (
        join_live_rates(components, book)
        .groupBy(*group_keys)
        .agg(
            *(
                coalesce_zero(F.sum(convert_component(name))).cast("double").alias(name)
                for name in component_names
            )
        )
    )


def compute_broker_metrics(
    ledger_components: DataFrame,
    book: Book,
    as_of: date,
    group_keys: Sequence[str] = (),
    convert_adjustments: bool = False,
) -> DataFrame:
    """Compute `PNL_METRICS` by `group_keys` from the output of `compute_ledger_components`."""
    components = union_by_name(
        [ledger_components, _read_previous_eod_open_pnl(book, as_of)]
    )
    return compute_metrics_from_components(
        components, book, group_keys, convert_adjustments
    )


def compute_metrics_from_components(
    components: DataFrame,
    book: Book,
    group_keys: Sequence[str],
    convert_adjustments: bool = False,
) -> DataFrame:
    """Compute `PNL_METRICS` by `group_keys` from the four per-segment components."""
    return _sum_components_in_eur(
        components, book, group_keys, convert_adjustments
    ).withColumn(
        LIVE_PNL,
        reduce(operator.sub, map(col, (PREVIOUS_EOD_OPEN, *LEDGER_COMPONENTS))),
    )


def live_broker_pnl(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    zone: str = "UTC",
    convert_adjustments: bool = False,
    day_start: int = TRADING_DAY_START,
) -> DataFrame:
    """Return intraday broker P&L in EUR and its four components as a single row.

    By trading desk convention, today's adjustments are summed without currency conversion
    unless `convert_adjustments` is set. The trading day starts `day_start` seconds after midnight
    in `zone`.
    """
    as_of = as_of or today(zone)
    book = Book.of(spark, source)
    ledger_components = compute_ledger_components(
        book.trades, book, as_of, zone, day_start=day_start
    )
    return compute_broker_metrics(
        ledger_components, book, as_of, convert_adjustments=convert_adjustments
    )


def live_pnl_by_segment(
    spark: SparkSession, source: Source, as_of: date | None = None, zone: str = "UTC"
) -> DataFrame:
    """Return intraday broker P&L per segment, with adjustments also converted to EUR."""
    as_of = as_of or today(zone)
    book = Book.of(spark, source)
    ledger_components = compute_ledger_components(book.trades, book, as_of, zone)
    return compute_broker_metrics(
        ledger_components, book, as_of, SEGMENT, convert_adjustments=True
    )


def _compute_selected_components(
    book: Book, as_of: date, zone: str, *component_names: str
) -> DataFrame:
    """Compute only the named components, so the scan can skip unrelated rows."""
    return _sum_components_in_eur(
        compute_ledger_components(book.trades, book, as_of, zone, component_names), book
    )


def closed_today_pnl(
    spark: SparkSession, source: Source, as_of: date | None = None, zone: str = "UTC"
) -> DataFrame:
    """Return realised client P&L in EUR on trades closed since the start of the trading day."""
    as_of = as_of or today(zone)
    return _compute_selected_components(
        Book.of(spark, source), as_of, zone, CLOSED_TODAY
    )


def balance_transactions_today(
    spark: SparkSession, source: Source, as_of: date | None = None, zone: str = "UTC"
) -> DataFrame:
    """Sum today's client fees, interest and balance corrections, without currency conversion."""
    as_of = as_of or today(zone)
    return _compute_selected_components(
        Book.of(spark, source), as_of, zone, ADJUSTMENTS
    )


def closed_pnl_since_eod(
    spark: SparkSession, source: Source, as_of: date | None = None, zone: str = "UTC"
) -> DataFrame:
    """Return today's total realised client P&L: closed trades plus adjustments."""
    as_of = as_of or today(zone)
    components = _compute_selected_components(
        Book.of(spark, source), as_of, zone, CLOSED_TODAY, ADJUSTMENTS
    )
    return components.select((col(CLOSED_TODAY) + col(ADJUSTMENTS)).alias("closed_pnl"))


def open_pnl_eur(spark: SparkSession, source: Source) -> DataFrame:
    """Return the floating P&L of open client trades in EUR, or 0 if there are none."""
    return _compute_selected_components(
        Book.of(spark, source), today(), "UTC", OPEN_NOW
    )


def eod_open_pnl(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return open P&L from the previous EOD snapshot, in EUR at today's rates."""
    as_of = as_of or today()
    book = Book.of(spark, source)
    return _sum_components_in_eur(_read_previous_eod_open_pnl(book, as_of), book)
