"""Each account's lifetime P&L in EUR, and its change over the comparison periods.

The baseline for an N-day period is the statement from exactly N days ago, at today's rate, with no
fallback to another date. Amounts are converted using the currencies in `account_mappings`, once per
mapping row, and duplicate statements are double-counted. `account_mapping_audit`,
`repeated_key_check` and `period_dropouts` list the affected accounts.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from closebook.functions.accounts import lifetime_pnl
from closebook.functions.clock import today
from closebook.functions.money import (
    cast_decimals_to_double,
    round_to_cents,
    to_decimal,
    is_material,
    zero_rate_error,
)
from closebook.plans.enrich import join_live_rates
from closebook.plans.pnl.statement import standings
from closebook.rules import LIVE_PERIOD, PERIOD_DAYS
from closebook.sources.book import Book, Source

Periods = Mapping[str, int]

PERIOD_ROWS_SCHEMA = "login BIGINT NOT NULL, pnl_change DOUBLE, equity_eur DOUBLE, effective_period STRING NOT NULL"


def read_baselines(
    book: Book, as_of: date, periods: Periods = PERIOD_DAYS
) -> DataFrame:
    """Return a `baselines` array of (`effective_period`, `pnl`) structs per login.

    Periods without a snapshot are omitted. Only the requested dates are read, in a single scan.
    """
    baseline_dates = {
        period: as_of - timedelta(days=days) for period, days in periods.items()
    }

    def build_baseline(period: str) -> Column:
        is_baseline_date = col("effective_date") == baseline_dates[period]
        pnl = F.sum(when(is_baseline_date, col("pnl")))
        entry = struct(lit(period).alias("effective_period"), pnl.alias("pnl"))
        return when(bool_or(is_baseline_date), entry)

    return (
        book.account_history.filter(
            col("effective_date").isin(*baseline_dates.values())
        )
        .withColumn("pnl", lifetime_pnl())
        .groupBy("login")
        .agg(
            array_compact(array(*map(build_baseline, baseline_dates))).alias(
                "baselines"
            )
        )
    )


def _compute_eur_factors(book: Book) -> DataFrame:
    """Compute `eur_factor` per login: sum(1 / rate) over its mappings, null if none has a rate."""
    inverse_rate = try_divide(lit(1), "fx_to_eur").cast("decimal(38,22)")
    return (
        join_live_rates(book.account_mappings, book)
        .groupBy("login")
        .agg(
            F.sum(inverse_rate).cast("double").alias("eur_factor"),
            bool_or(col("fx_to_eur") == 0).alias("has_zero_rate"),
        )
    )


def _convert_to_eur(df: DataFrame, *amount_cols: str) -> DataFrame:
    """Convert `amount_cols` to EUR, rounding each to cents independently."""
    factor = when(col("has_zero_rate"), zero_rate_error()).otherwise(col("eur_factor"))
    unrounded = df.withColumns(
        {name: col(name).cast("double") * factor for name in amount_cols}
    )
    return unrounded.withColumns({name: round_to_cents(name) for name in amount_cols})


def with_comparisons(
    accounts: DataFrame, book: Book, as_of: date, periods: Periods = PERIOD_DAYS
) -> DataFrame:
    """Join the EUR factors and baselines that `build_period_rows` needs besides `equity` and `pnl`.

    `accounts` must have one row per login.
    """
    with_factor = accounts.join(_compute_eur_factors(book), "login", "left")
    if not periods:
        return with_factor.withColumn("baselines", array())
    return with_factor.join(read_baselines(book, as_of, periods), "login", "left")


def build_period_rows(accounts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each account into a live row and a row per baseline, skipping those at break-even."""
    live_baseline = struct(
        lit(LIVE_PERIOD).alias("effective_period"), lit(0).alias("pnl")
    )
    baselines = concat(array(live_baseline), coalesce("baselines", array()))
    account_periods = (
        _convert_to_eur(accounts.filter(is_material("pnl")), "pnl", "equity")
        .withColumn("start", explode(baselines))
        .withColumn("pnl_then", col("start.pnl"))
    )
    return _convert_to_eur(account_periods, "pnl_then").selectExpr(
        "login",
        "CAST(pnl - pnl_then AS DOUBLE) AS pnl_change",
        "CAST(equity AS DOUBLE) AS equity_eur",
        "start.effective_period",
        *passthrough_cols,
    )


def build_account_period_report(
    book: Book, as_of: date, periods: Periods = PERIOD_DAYS
) -> DataFrame:
    """Build the live account report: (`login`, `pnl_change`, `equity_eur`, `effective_period`)."""
    return build_period_rows(with_comparisons(standings(book), book, as_of, periods))


def build_period_report_from_statements(
    statements: DataFrame, book: Book, as_of: date
) -> DataFrame:
    """Build the live account report from precomputed `equity` and `deposits` per `login`."""
    accounts = statements.select(
        "login", to_decimal("equity").alias("equity"), lifetime_pnl().alias("pnl")
    )
    return build_period_rows(with_comparisons(accounts, book, as_of))


def _build_single_period_report(book: Book, as_of: date, period: str) -> DataFrame:
    report = build_account_period_report(book, as_of, {period: PERIOD_DAYS[period]})
    return report.filter(col("effective_period") == period)


def account_pnl_live(spark: SparkSession, source: Source) -> DataFrame:
    """Return lifetime P&L and equity in EUR for each account that is not at break-even."""
    return build_account_period_report(Book.of(spark, source), today(), periods={})


def account_pnl_daily(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each account's P&L change in EUR since the previous day's statement."""
    as_of = as_of or today()
    return _build_single_period_report(Book.of(spark, source), as_of, "DAILY")


def account_pnl_weekly(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each account's P&L change in EUR since the statement from 7 days ago."""
    as_of = as_of or today()
    return _build_single_period_report(Book.of(spark, source), as_of, "WEEKLY")


def account_pnl_biweekly(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each account's P&L change in EUR since the statement from 15 days ago."""
    as_of = as_of or today()
    return _build_single_period_report(Book.of(spark, source), as_of, "BIWEEKLY")


def account_pnl_monthly(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each account's P&L change in EUR since the statement from 30 days ago."""
    as_of = as_of or today()
    return _build_single_period_report(Book.of(spark, source), as_of, "MONTHLY")


def account_pnl_baseline(
    spark: SparkSession, source: Source, as_of: date | None = None, days: int = 1
) -> DataFrame:
    """Return each account's lifetime P&L stored exactly `days` days ago, in EUR at today's rate."""
    as_of = as_of or today()
    book = Book.of(spark, source)
    baseline_pnl = read_baselines(book, as_of, {"THEN": days}).selectExpr(
        "login", "baselines[0].pnl AS pnl"
    )
    converted = _convert_to_eur(
        baseline_pnl.join(_compute_eur_factors(book), "login", "left"), "pnl"
    )
    return cast_decimals_to_double(converted.selectExpr("login", "pnl AS pnl_change"))
