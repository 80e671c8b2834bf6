"""Churn prediction for active trading accounts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, log1p, when

from closebook.functions.clock import DAY, to_epoch_seconds, time_bucket, today
from closebook.functions.ledger import is_trade
from closebook.models.classifier import (
    HORIZON_DAYS,
    fit_logistic_regression,
    explode_cutoff_offsets,
)
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize

FEATURES = (
    "idle_days",
    "tenure_days",
    "trades_14d",
    "trades_60d",
    "days_14d",
    "days_60d",
    "days",
)


def account_churn_model(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Score the churn risk of accounts that traded in the 60 days before `cutoff`.

    Churn means no trades in the next 60 days. The model is trained on earlier cutoffs whose labels
    were known by `cutoff`. `churned` is the actual outcome and does not affect the score.
    """
    cutoff = cutoff or today() - timedelta(days=HORIZON_DAYS)
    accounts = materialize(
        _build_activity_features(Book.of(spark, source).trades, cutoff)
    )
    score = fit_logistic_regression(accounts.filter("vantage < 0"), FEATURES, "churned")
    return accounts.filter("vantage = 0").select(
        "login", "churned", score.alias("churn_score")
    )


def _build_activity_features(trades: DataFrame, cutoff: date) -> DataFrame:
    """Build log-scaled features and the churn label for each login active at each cutoff offset."""
    daily_counts = (
        trades.filter(is_trade() & isnotnull("opening_time"))
        .groupBy(
            "login",
            time_bucket(col("opening_time") - to_epoch_seconds(cutoff), DAY).alias(
                "day"
            ),
        )
        .count()
        .withColumn("vantage", explode_cutoff_offsets())
    )
    days_ago = col("vantage") - col("day")
    lag_days = when(days_ago > 0, days_ago)
    feature_exprs = {
        "idle_days": F.min(lag_days),
        "tenure_days": F.max(lag_days),
        "days": count(lag_days),
    }
    for lookback in (14, 60):
        feature_exprs[f"trades_{lookback}d"] = F.sum(
            when(lag_days <= lookback, col("count")).otherwise(0)
        )
        feature_exprs[f"days_{lookback}d"] = count_if(lag_days <= lookback)
    return (
        daily_counts.groupBy("login", "vantage")
        .agg(
            *(log1p(feature_exprs[name]).alias(name) for name in FEATURES),
            bool_or(lag_days <= HORIZON_DAYS).alias("is_active"),
            (~bool_or(days_ago.between(1 - HORIZON_DAYS, 0))).alias("churned"),
        )
        .filter("is_active")
    )
