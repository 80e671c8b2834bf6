"""Account rankings by P&L."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number

from closebook.functions.clock import today
from closebook.operators.joins import skew_join
from closebook.operators.scan import Frame, with_window_aggregates, sum_of
from closebook.plans.pnl.periods import build_account_period_report, account_pnl_daily
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize


def top_losing_clients(
    spark: SparkSession, source: Source, as_of: date | None = None, count: int = 10
) -> DataFrame:
    """Return the accounts with the largest EUR losses since the previous day's statement."""
    as_of = as_of or today()
    return _rank_top_n(
        account_pnl_daily(spark, source, as_of), -col("pnl_change"), count
    )


def top_winning_clients(
    spark: SparkSession, source: Source, as_of: date | None = None, count: int = 10
) -> DataFrame:
    """Return the accounts with the largest EUR gains since the previous day's statement."""
    as_of = as_of or today()
    return _rank_top_n(
        account_pnl_daily(spark, source, as_of), col("pnl_change"), count
    )


def _rank_top_n(df: DataFrame, amount: Column, count: int) -> DataFrame:
    """Rank the `count` rows with the largest positive `amount`, breaking ties by login."""
    sort_keys = [amount.desc_nulls_last(), "login"]
    rank = row_number().over(Window.partitionBy("effective_period").orderBy(*sort_keys))
    top_accounts = df.orderBy(*sort_keys).limit(count).filter(amount > 0)
    return top_accounts.select(rank.alias("place"), "login", "pnl_change", "equity_eur")


def account_pnl_ranking(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Rank accounts within each period by P&L change, from largest loss to largest gain.

    Ties share a rank, and accounts that cannot be converted to EUR tie for last. Inactive accounts
    all tie at zero and skew the data, so ranks are computed per distinct change and joined back.
    """
    as_of = as_of or today()
    join_keys = ["effective_period", "sort_key"]
    pnl_changes = materialize(
        build_account_period_report(Book.of(spark, source), as_of).select(
            "effective_period",
            "login",
            "pnl_change",
            coalesce("pnl_change", lit(math.inf)).alias("sort_key"),
        )
    )
    ranks = with_window_aggregates(
        materialize(pnl_changes.groupBy(*join_keys).count()),
        keys=["effective_period"],
        order=["sort_key"],
        ahead=sum_of(col("count"), Frame.BEFORE),
        period_accounts=sum_of(col("count"), Frame.ALL),
    )
    return skew_join(pnl_changes, ranks, join_keys, spread_by=["login"]).selectExpr(
        "effective_period",
        "login",
        "pnl_change",
        "coalesce(ahead, 0) + 1 AS place",
        "period_accounts",
    )
