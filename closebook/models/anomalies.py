"""Detect accounts whose cash flows are anomalous for their trading activity."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    covar_pop,
    greatest,
    lit,
    log1p,
    regr_avgx,
    regr_slope,
    sqrt,
    struct,
    var_pop,
    when,
)

from closebook.functions.ledger import counts_in_equity, flow_kind, is_trade
from closebook.functions.money import exact_sum, coalesce_zero, to_eur
from closebook.models.classifier import FIT_DECIMAL_PLACES
from closebook.plans.enrich import join_live_rates, join_real_accounts
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize

# Maps each scored amount column to the cash flow kinds that it sums.
FLOW_KINDS_BY_COLUMN = {
    "deposits_eur": ("deposit",),
    "withdrawals_eur": ("withdrawal",),
    "bonuses_eur": ("bonus", "balance_from_bonus"),
    "fixes_eur": ("balance_fixed",),
}
# Standard deviation floors for log amounts and shares. They prevent small amounts from scoring
# highly when very few accounts have that kind of flow.
MIN_SIZE_SPREAD = 0.5
MIN_SHARE_SPREAD = 0.1
# Smoothing term added to each account's total, so that shares of tiny totals carry little weight.
NEGLIGIBLE_AMOUNT_EUR = 100
# Accounts more than this many standard deviations from the initial fit are excluded from the refit.
OUTLIER_THRESHOLD = 3


def cash_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score how unusual the size and mix of each real account's cash flows are for its trading.

    Deposits, withdrawals, bonuses and manual balance fixes each give two features: the log of the
    gross EUR amount and its share of the total. Each feature is regressed on the log trade count
    across all accounts, so no peer group is needed. `anomaly_score` is the Euclidean norm of the
    eight standardised residuals, with negative values clipped to zero, and `main_reason` names the
    largest. Accounts without an exchange rate have no score.
    """
    accounts = materialize(_aggregate_account_activity(Book.of(spark, source)))
    smoothed_total = sum(map(col, FLOW_KINDS_BY_COLUMN)) + NEGLIGIBLE_AMOUNT_EUR
    features = {
        name: _Measure(log1p(name), MIN_SIZE_SPREAD) for name in FLOW_KINDS_BY_COLUMN
    } | {
        name.replace("_eur", "_share"): _Measure(
            col(name) / smoothed_total, MIN_SHARE_SPREAD
        )
        for name in FLOW_KINDS_BY_COLUMN
    }
    initial_residuals = _standardised_residuals(
        accounts, features, dict.fromkeys(features, lit(True))
    )
    is_inlier = {
        name: F.abs(residual) <= OUTLIER_THRESHOLD
        for name, residual in initial_residuals.items()
    }
    scores = {
        name: F.round(when(residual < 0, 0.0).otherwise(residual), FIT_DECIMAL_PLACES)
        for name, residual in _standardised_residuals(
            accounts, features, is_inlier
        ).items()
    }

    named_scores = (
        struct(score.alias("by"), lit(name).alias("name"))
        for name, score in scores.items()
    )
    top_feature = greatest(*named_scores)
    return accounts.select(
        "*",
        sqrt(sum(score**2 for score in scores.values())).alias("anomaly_score"),
        when(top_feature["by"] > 0, top_feature["name"]).alias("main_reason"),
    )


class _Measure(NamedTuple):
    value: Column
    min_spread: float


def _standardised_residuals(
    accounts: DataFrame,
    features: Mapping[str, _Measure],
    fit_filters: Mapping[str, Column],
) -> dict[str, Column]:
    """Return each feature's least-squares residuals, scaled by their floored standard deviation."""
    log_trades = log1p("trade_count")

    def fit_regression(value: Column) -> Column:
        slope = coalesce_zero(regr_slope(value, log_trades))
        intercept = avg(value) - slope * regr_avgx(value, log_trades)
        variance = var_pop(value) - slope * covar_pop(value, log_trades)
        params = (slope, intercept, sqrt(F.abs(variance)))
        return array(
            *(F.round(coalesce_zero(param), FIT_DECIMAL_PLACES) for param in params)
        )

    values = (
        when(fit_filters[name], feature.value) for name, feature in features.items()
    )
    fits = accounts.agg(*map(fit_regression, values)).first()
    return {
        name: (feature.value - intercept - slope * log_trades)
        / max(stddev, feature.min_spread)
        for (name, feature), (slope, intercept, stddev) in zip(
            features.items(), fits, strict=True
        )
    }


def _aggregate_account_activity(book: Book) -> DataFrame:
    """Return the trade count and gross cash flows of each real account with ledger rows."""
    per_login = (
        book.trades.filter(counts_in_equity())
        .withColumns({"flow_kind": flow_kind(), "size": F.abs("profit")})
        .groupBy("login")
        .agg(
            count_if(is_trade()).alias("trade_count"),
            *(
                coalesce_zero(exact_sum("size", col("flow_kind").isin(*kinds))).alias(
                    name
                )
                for name, kinds in FLOW_KINDS_BY_COLUMN.items()
            ),
        )
    )
    return join_live_rates(join_real_accounts(per_login, book), book).select(
        "login",
        "currency",
        "trade_count",
        *(to_eur(name).alias(name) for name in FLOW_KINDS_BY_COLUMN),
    )
