"""Daily trade count forecasts per symbol."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    isnotnull,
    lit,
    pmod,
    posexplode,
    try_element_at,
    when,
)

from closebook.functions.clock import DAY, to_epoch_seconds, time_bucket, today
from closebook.functions.ledger import is_trade
from closebook.functions.money import coalesce_zero
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize

DAYS_PER_WEEK = 7
HORIZON_DAYS = 14
BASELINE_DAYS = 28
# Moving average weights for a symbol's weekly level, most recent week first.
WEEK_WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 1)
# Trade count at which a symbol's own weekly seasonality has the same weight as the market prior.
SEASONALITY_PRIOR_TRADES = 200


def symbol_activity_forecast(
    spark: SparkSession,
    source: Source,
    first_date: date | None = None,
) -> DataFrame:
    """Return forecast, baseline and actual daily trades per symbol for 14 days from `first_date`.

    The forecast is the symbol's recent weekly trade count times the weekday's seasonal share, and
    the baseline is a simple average. Both use only data from before `first_date`.
    """
    first_date = first_date or today() - timedelta(days=HORIZON_DAYS)
    start_time = to_epoch_seconds(first_date)
    day = time_bucket(col("opening_time") - start_time, DAY)
    symbol_stats = materialize(
        Book.of(spark, source)
        .trades.filter(is_trade() & isnotnull("symbol") & (col("opening_time") > 0))
        .groupBy("symbol", day.alias("day"))
        .count()
        .transform(_aggregate_by_symbol)
    )
    market_counts = symbol_stats.agg(
        *(F.sum(col("by_weekday")[n]) for n in range(DAYS_PER_WEEK))
    ).first()
    market_total = sum(count or 0 for count in market_counts) or 1
    market_share = lit([(count or 0) / market_total for count in market_counts])

    weekday = col("day") % DAYS_PER_WEEK
    weekday_share = (
        col("by_weekday")[weekday] + SEASONALITY_PRIOR_TRADES * market_share[weekday]
    ) / (col("past_trades") + SEASONALITY_PRIOR_TRADES)
    return symbol_stats.select(
        "*", posexplode("actuals").alias("day", "actual_trades")
    ).select(
        "symbol",
        date_add(lit(first_date), col("day")).alias("forecast_date"),
        "actual_trades",
        "baseline_trades",
        (col("weekly_level") * weekday_share).alias("forecast_trades"),
    )


def _aggregate_by_symbol(daily: DataFrame) -> DataFrame:
    """Aggregate forecast inputs for each symbol with history. Day 0 is the first forecast day."""
    day, count = col("day"), col("count")

    def sum_trades(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, count)))

    weeks_ago = ceil(-day / DAYS_PER_WEEK).cast("int")
    weight = when(day < 0, try_element_at(lit(list(WEEK_WEIGHTS)), weeks_ago))
    by_weekday = [
        sum_trades((day < 0) & (pmod(day, DAYS_PER_WEEK) == n))
        for n in range(DAYS_PER_WEEK)
    ]
    return (
        daily.groupBy("symbol")
        .agg(
            sum_trades(day < 0).alias("past_trades"),
            (sum_trades(day.between(-BASELINE_DAYS, -1)) / BASELINE_DAYS).alias(
                "baseline_trades"
            ),
            (coalesce_zero(F.sum(weight * count)) / sum(WEEK_WEIGHTS)).alias(
                "weekly_level"
            ),
            array(*by_weekday).alias("by_weekday"),
            array(*(sum_trades(day == n) for n in range(HORIZON_DAYS))).alias(
                "actuals"
            ),
        )
        .filter("past_trades > 0")
    )
