"""Client P&L per listed instrument."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from closebook.functions.clock import to_epoch_seconds, today
from closebook.functions.ledger import counts_in_equity, is_trade
from closebook.functions.money import round_to_cents, coalesce_zero
from closebook.operators.rows import explode_labels, top_n_per_group
from closebook.plans.enrich import filter_listed_symbols, aggregate_pnl_by_account
from closebook.rules import PERIOD_DAYS, TRADING_DAY_START
from closebook.sources.book import Book, Source


def symbol_period_pnl(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Sum realised client P&L in EUR per listed symbol for the last 1, 7, 15 and 30 trading days."""
    as_of = as_of or today()
    book = Book.of(spark, source)
    period_starts = {
        period: to_epoch_seconds(as_of - timedelta(days=days - 1), TRADING_DAY_START)
        for period, days in PERIOD_DAYS.items()
    }
    closing_time = col("closing_time")
    is_recent = closing_time > min(period_starts.values())
    recent_trades = filter_listed_symbols(
        book.trades.filter(is_trade() & is_recent), book
    )
    period_filters = {
        period: closing_time > start for period, start in period_starts.items()
    }
    group_keys = ["symbol", "effective_period"]
    return (
        aggregate_pnl_by_account(
            explode_labels(recent_trades, "effective_period", period_filters),
            book,
            *group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.count("*").alias("account_count"),
            coalesce_zero(F.sum("pnl_eur")).alias("pnl_eur"),
        )
    )


def symbol_top_clients(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top `count` winners and losers per listed symbol, by lifetime P&L in EUR."""
    book = Book.of(spark, source)
    trades = filter_listed_symbols(
        book.trades.filter(is_trade() & counts_in_equity()), book
    )
    account_pnl = (
        aggregate_pnl_by_account(trades, book, "symbol")
        .select(
            "symbol", "login", round_to_cents("pnl_eur").cast("double").alias("pnl_eur")
        )
        .withColumn("side", when(col("pnl_eur") > 0, "winner").otherwise("loser"))
    )
    sort_keys = [F.abs("pnl_eur").desc_nulls_last(), "login"]
    ranked = top_n_per_group(account_pnl, ["symbol", "side"], sort_keys, count, "place")
    # Zero and null P&L sort last among the losers, so filtering them out leaves no rank gaps.
    return ranked.filter("pnl_eur != 0").select(
        "symbol", "side", "place", "login", "pnl_eur"
    )
