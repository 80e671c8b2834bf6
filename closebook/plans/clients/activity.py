"""Trading activity and performance metrics per account."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    months_between,
    pmod,
    spark_partition_id,
    when,
)

from closebook.functions.clock import today, utc_date, utc_month
from closebook.functions.ledger import (
    booked_amount,
    counts_in_equity,
    is_closed,
    is_inactivity_fee,
    is_open,
    is_trade,
    is_transfer,
    is_amount_missing,
    net_amount,
)
from closebook.functions.money import (
    cast_decimals_to_double,
    exact_sum,
    round_to_money_scale,
    coalesce_zero,
    to_eur,
)
from closebook.operators.rows import fill_range
from closebook.operators.scan import Frame, row_count, with_window_aggregates, sum_of
from closebook.plans.enrich import join_live_rates, join_real_accounts
from closebook.rules import DORMANCY_DAYS, MATERIALITY
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize_and_measure

# Accounts with at least 0.5% of a month's rows must be included and those below 0.4% excluded.
# The sketch's error is under 0.03% of the rows, so the threshold is set at the midpoint.
HEAVY_HITTER_SHARE = 0.0045
TRACKED_ACCOUNTS = 10_000
SKETCH_MERGE_FAN_OUT = 64


def account_trading_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute wins, losses, gross P&L, median holding time and longest losing streak per login."""
    closed = Book.of(spark, source).trades.filter(
        is_trade() & is_closed() & ~is_amount_missing()
    )
    holding_time = expr("closing_time - opening_time AS hold")
    trades, metrics = materialize_and_measure(
        closed.withColumn("net", net_amount()).select(
            "login",
            "closing_time",
            "ticket",
            holding_time,
            round_to_money_scale("net").alias("net"),
        ),
        trades=count("*"),
    )
    stats = _aggregate_wins_and_losses(trades, metrics["trades"]).join(
        _median_holding_time(trades, metrics["trades"]), "login", "left"
    )
    return cast_decimals_to_double(stats).select(
        "login",
        "trade_count",
        "win_count",
        "loss_count",
        "gross_profit",
        "gross_loss",
        "median_hold",
        "longest_losing_streak",
    )


def _aggregate_wins_and_losses(trades: DataFrame, num_trades: int) -> DataFrame:
    is_win = col("net") > 0
    is_loss = col("net") < 0
    # Gaps and islands: consecutive losses share the same running count of non-losing trades.
    run_id = sum_of((~is_loss).cast("long"))
    runs = with_window_aggregates(
        trades, ["login"], ["closing_time", "ticket"], num_trades, run=run_id
    )
    aggs = {
        "trade_count": count("*"),
        "win_count": count_if(is_win),
        "loss_count": count_if(is_loss),
        "gross_profit": exact_sum("net", is_win),
        "gross_loss": exact_sum("net", is_loss),
    }
    return (
        runs.groupBy("login", "run")
        .agg(*(aggregate.alias(name) for name, aggregate in aggs.items()))
        .groupBy("login")
        .agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in aggs),
            F.max("loss_count").alias("longest_losing_streak"),
        )
    )


def _median_holding_time(trades: DataFrame, num_trades: int) -> DataFrame:
    """Compute the exact median holding time per login.

    Uses row numbers because `median` would buffer all of a login's values in one task.
    """
    ranked_trades = with_window_aggregates(
        trades.filter("hold >= 0"),
        keys=["login"],
        order=["hold", "ticket"],
        known_rows=num_trades,
        number=row_count(),
        holds=row_count(Frame.ALL),
    )
    median_rows = ranked_trades.filter("2 * number BETWEEN holds AND holds + 2")
    return median_rows.groupBy("login").agg(avg("hold").alias("median_hold"))


def dormant_accounts(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    dormancy_days: int = DORMANCY_DAYS,
) -> DataFrame:
    """Find funded real accounts due an inactivity fee (no open or recently closed trades)."""
    as_of = as_of or today()
    book = Book.of(spark, source)
    closing_time = when(is_closed(), col("closing_time"))
    cutoff_date = as_of - timedelta(days=dormancy_days)
    dormant = (
        book.trades.filter(counts_in_equity())
        .withColumn("amount", booked_amount())
        .groupBy("login")
        .agg(
            exact_sum("amount").alias("equity"),
            bool_or(is_open()).alias("has_open_trade"),
            utc_date(F.max(when(is_trade(), closing_time))).alias("last_trade_date"),
            utc_date(F.max(when(is_inactivity_fee(), closing_time))).alias(
                "last_fee_date"
            ),
        )
        .filter((col("equity") > lit(MATERIALITY)) & ~col("has_open_trade"))
        .filter(isnull("last_trade_date") | (col("last_trade_date") < cutoff_date))
    )
    return cast_decimals_to_double(join_real_accounts(dormant, book)).select(
        "login", "currency", "equity", "last_trade_date", "last_fee_date"
    )


def deposit_cohorts(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Report active accounts and realised EUR P&L by first-deposit month and months elapsed."""
    as_of = as_of or today()
    book = Book.of(spark, source)
    is_deposit = is_transfer() & (col("profit") > 0)
    account_months = (
        book.trades.filter(is_closed() & (is_trade() | is_deposit))
        .withColumn("net", net_amount())
        .groupBy("login", utc_month("closing_time").alias("month"))
        .agg(
            bool_or(is_trade()).alias("traded"),
            bool_or(~is_trade()).alias("deposited"),
            exact_sum("net", is_trade()).alias("net"),
        )
    )
    first_deposit_month = F.min(when(col("deposited"), col("month"))).over(
        Window.partitionBy("login")
    )
    with_cohort = account_months.withColumn("cohort_month", first_deposit_month)
    cohort_months = (
        join_live_rates(join_real_accounts(with_cohort, book), book)
        .filter("month >= cohort_month")
        .withColumn("month_number", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_number")
        .agg(
            count_if(col("month_number") == 0).alias("joined"),
            count_if("traded").alias("active_accounts"),
            F.sum(to_eur("net")).alias("pnl_eur"),
        )
    )
    age = months_between(lit(as_of.replace(day=1)), "cohort_month").cast("int")
    return fill_range(
        cohort_months, ["cohort_month"], "month_number", lit(0), age
    ).select(
        "cohort_month",
        "month_number",
        F.sum("joined")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_accounts"),
        coalesce_zero("active_accounts").alias("active_accounts"),
        coalesce_zero("pnl_eur").alias("pnl_eur"),
    )


def approx_busiest_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts with roughly 0.5% or more of a month's ledger rows.

    A frequent-items sketch finds them in one pass, without shuffling a count for every account.
    Each month's sketches are merged in two stages so that no single task receives them all.
    """
    top_k = int(1 / HEAVY_HITTER_SHARE) + 1
    monthly_sketches = (
        Book.of(spark, source)
        .trades.filter("opening_time > 0")
        .select(
            utc_month("opening_time").alias("opening_month"),
            pmod(spark_partition_id(), SKETCH_MERGE_FAN_OUT).alias("branch"),
            "login",
        )
        .groupBy("opening_month", "branch")
        .agg(
            count("*").alias("month_rows"),
            expr(f"approx_top_k_accumulate(login, {TRACKED_ACCOUNTS})").alias("sketch"),
        )
        .groupBy("opening_month")
        .agg(
            F.sum("month_rows").alias("month_rows"),
            expr(f"approx_top_k_combine(sketch, {TRACKED_ACCOUNTS})").alias("sketch"),
        )
    )
    return monthly_sketches.selectExpr(
        "opening_month",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (login, estimated_rows)",
        "month_rows",
    ).filter(col("estimated_rows") >= col("month_rows") * HEAVY_HITTER_SHARE)
