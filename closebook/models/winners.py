"""Prediction of which clients will trade profitably against the broker."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log1p, try_divide, when

from closebook.functions.clock import DAY, to_epoch_seconds, time_bucket, today
from closebook.functions.ledger import (
    is_closed,
    is_trade,
    is_amount_missing,
    net_amount,
)
from closebook.functions.money import exact_sum, coalesce_zero
from closebook.models.classifier import (
    HORIZON_DAYS,
    fit_logistic_regression,
    explode_cutoff_offsets,
)
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize

MIN_PAST_TRADES = 10
# The cutoff offsets and the horizon are multiples of this, so finer time buckets are not needed.
BLOCK_DAYS = 30
# Trade count at which the shrinkage factor is 0.5.
SHRINKAGE_PRIOR_TRADES = 30

FEATURES = ("win_edge", "money_edge", "pace", "win_edge_at_pace")


def winning_client_model(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Score accounts with 10+ trades closed before `cutoff` on profitability in the next 60 days.

    The model is trained on earlier cutoffs whose labels were known by `cutoff`.
    `won` is the actual outcome (null if there were no trades) and does not affect the score.
    """
    cutoff = cutoff or today() - timedelta(days=HORIZON_DAYS)
    accounts = materialize(
        _build_performance_features(Book.of(spark, source).trades, cutoff)
    )
    score = fit_logistic_regression(
        accounts.filter("vantage < 0 AND won IS NOT NULL"), FEATURES, "won"
    )
    return accounts.filter("vantage = 0").select(
        "login", "past_trades", "won", score.alias("win_score")
    )


def _build_performance_features(trades: DataFrame, cutoff: date) -> DataFrame:
    """Build currency-independent features and the `won` label per login and cutoff offset."""
    block_start = (
        time_bucket(col("closing_time") - to_epoch_seconds(cutoff), BLOCK_DAYS * DAY)
        * BLOCK_DAYS
    )
    is_win = col("net") > 0
    block_totals = (
        trades.filter(is_trade() & is_closed() & ~is_amount_missing())
        .withColumn("net", net_amount())
        .groupBy("login", block_start.alias("day"))
        .agg(
            F.count("*").alias("trades"),
            count_if(is_win).alias("wins"),
            exact_sum("net").alias("net"),
            exact_sum("net", is_win).alias("gains"),
        )
        .withColumn("vantage", explode_cutoff_offsets())
    )
    days_ahead = col("day") - col("vantage")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)))

    is_past = days_ahead < 0
    count, wins, net, gains = (
        sum_if(name, is_past) for name in ("trades", "wins", "net", "gains")
    )
    shrinkage = count / (count + SHRINKAGE_PRIOR_TRADES)
    gains_and_losses = (2 * coalesce_zero(gains) - net).cast("double")
    return (
        block_totals.groupBy("login", "vantage")
        .agg(
            count.alias("past_trades"),
            (sum_if("net", days_ahead.between(0, HORIZON_DAYS - 1)) > 0).alias("won"),
            (shrinkage * (wins / count - 0.5)).alias("win_edge"),
            (shrinkage * coalesce_zero(try_divide(net, gains_and_losses))).alias(
                "money_edge"
            ),
            log1p(
                coalesce_zero(sum_if("trades", days_ahead.between(-HORIZON_DAYS, -1)))
            ).alias("pace"),
        )
        .filter(col("past_trades") >= MIN_PAST_TRADES)
        .withColumn("win_edge_at_pace", col("win_edge") * col("pace"))
    )
