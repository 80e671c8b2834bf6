"""Approximate metrics per instrument, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    unix_date,
)

from closebook.functions.clock import utc_date
from closebook.functions.ledger import is_closed, is_trade, net_amount
from closebook.functions.money import to_eur
from closebook.plans.enrich import join_live_rates, join_real_accounts_by_row
from closebook.sources.book import Book, Source

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def approx_active_traders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct accounts trading each symbol per day and over the trailing 7 and 30 days.

    One HyperLogLog sketch is built per symbol and day; the rolling windows union those sketches.
    """
    daily_sketches = (
        Book.of(spark, source)
        .trades.filter(is_trade() & isnotnull("symbol") & (col("opening_time") > 0))
        .groupBy("symbol", utc_date("opening_time").alias("opening_date"))
        .agg(
            count("*").alias("trade_count"),
            hll_sketch_agg("login", HLL_LOG_BUCKETS).alias("traders"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy(unix_date("opening_date"))
    sketches = {1: col("traders")} | {
        days: hll_union_agg("traders").over(symbol_window.rangeBetween(1 - days, 0))
        for days in (7, 30)
    }
    return daily_sketches.select(
        "symbol",
        "opening_date",
        "trade_count",
        *(
            hll_sketch_estimate(s).alias(f"traders_{days}d")
            for days, s in sketches.items()
        ),
    )


def approx_trade_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of closed-trade P&L in EUR per symbol."""
    book = Book.of(spark, source)
    closed_trades = book.trades.filter(
        is_trade() & is_closed() & isnotnull("symbol")
    ).select("ticket", "login", "symbol", net_amount().alias("net"))
    percentiles = percentile_approx(
        "pnl_eur", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_live_rates(join_real_accounts_by_row(closed_trades, book), book)
        .withColumn("pnl_eur", to_eur("net"))
        .groupBy("symbol")
        .agg(
            count("pnl_eur").alias("trade_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .filter("trade_count > 0")
    )
