"""Ledger audits for report exclusions, history constraint violations and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from closebook.functions.accounts import is_test_group
from closebook.functions.clock import DAY, to_trading_epoch, utc_date, utc_month
from closebook.functions.ledger import (
    booked_amount,
    counts_in_equity,
    is_trade_or_cash,
    is_closed,
    is_trade,
    is_amount_missing,
)
from closebook.functions.money import cast_decimals_to_double, exact_sum, coalesce_zero
from closebook.operators.rows import (
    first_matching_label,
    explode_labels,
    top_n_per_group,
)
from closebook.plans.enrich import (
    flag_listed_symbols,
    join_any_account,
    join_live_rates,
    join_real_accounts,
    aggregate_pnl_by_account,
)
from closebook.rules import SEGMENT_SNAPSHOT_TIME, TRADING_DAY_START
from closebook.sources.book import Book, Source


def ledger_exclusions(spark: SparkSession, source: Source) -> DataFrame:
    """Count ledger rows by the first reason a report would exclude them.

    The counts sum to the ledger's row count; rows that no report excludes are labelled "counted".
    """
    book = Book.of(spark, source)
    row_rules = {
        "other_cmd": ~is_trade_or_cash().eqNullSafe(True),
        "bad_time": ~counts_in_equity().eqNullSafe(True),
        "null_amount": is_amount_missing(),
    }
    per_login = (
        flag_listed_symbols(book.trades, book)
        .groupBy(
            "login",
            first_matching_label(row_rules).alias("row_fault"),
            (is_trade() & ~col("is_listed")).alias("is_unlisted"),
        )
        .agg(count("*").alias("row_count"), exact_sum("profit").alias("profit"))
    )
    account_rules = {
        "no_user": ~col("is_user"),
        "no_group": isnull("group_name"),
        "test_group": is_test_group(),
        "no_currency": isnull("currency"),
    }
    pricing_rules = {
        "no_rate": coalesce_zero("fx_to_eur") <= 0,
        "unlisted_symbol": col("is_unlisted"),
    }
    reason = coalesce(
        first_matching_label(account_rules),
        "row_fault",
        first_matching_label(pricing_rules, "counted"),
    )
    return cast_decimals_to_double(
        join_live_rates(join_any_account(per_login, book), book)
        .groupBy(reason.alias("reason"), "currency")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("login").alias("account_count"),
            coalesce_zero(F.sum("profit")).alias("profit_total"),
        )
    )


def snapshot_constraint_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find symbols and currencies on market trades that would violate history table constraints.

    Run this before the nightly jobs: a single invalid value makes them reject the whole snapshot.
    """
    book = Book.of(spark, source)
    long_symbol = when(length("symbol") > 16, col("symbol"))
    per_login = (
        book.trades.filter(is_trade())
        .groupBy("login", long_symbol.alias("long_symbol"))
        .agg(count("*").alias("trade_count"), F.min("ticket").alias("first_ticket"))
    )
    rules = {
        "symbol_over_16": isnotnull("long_symbol"),
        "currency_over_6": length("currency") > 6,
        "currency_over_16": length("currency") > 16,
        "currency_null": isnull("currency"),
    }
    bad_value = expr("IF(rule_name = 'symbol_over_16', long_symbol, currency)")
    return (
        explode_labels(join_any_account(per_login, book), "rule_name", rules)
        .groupBy("rule_name", bad_value.alias("bad_value"))
        .agg(
            F.sum("trade_count").alias("trade_count"),
            count_distinct("login").alias("account_count"),
            F.min("first_ticket").alias("first_ticket"),
        )
    )


def late_booking_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Find dates whose segment snapshot is missing rows booked or corrected after it ran."""
    book = Book.of(spark, source)
    closing_time = col("closing_time")
    snapshot_time = closing_time + pmod(SEGMENT_SNAPSHOT_TIME - closing_time, DAY)
    delay = col("record_time") - snapshot_time
    per_login = (
        book.trades.filter(is_trade_or_cash() & is_closed() & (delay > 0))
        .withColumn("amount", booked_amount())
        .groupBy("login", utc_date(snapshot_time).alias("effective_date"))
        .agg(
            count("*").alias("late_rows"),
            exact_sum("amount").alias("amount"),
            F.max(delay).alias("delay"),
        )
    )
    return cast_decimals_to_double(
        join_real_accounts(per_login, book)
        .groupBy("effective_date", "currency")
        .agg(
            F.sum("late_rows").alias("late_rows"),
            count("*").alias("account_count"),
            coalesce_zero(F.sum("amount")).alias("late_amount"),
            F.max("delay").alias("longest_delay"),
        )
    )


def overnight_gap_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Sum client P&L in EUR realised between the segment snapshot and the start of a trading day.

    That day's live figure uses the snapshot as its baseline but counts these trades as neither open
    nor closed today, so it overstates the broker's P&L since the snapshot by this amount.
    """
    book = Book.of(spark, source)
    since_snapshot = pmod(col("closing_time") - SEGMENT_SNAPSHOT_TIME, DAY)
    in_gap = since_snapshot.between(1, DAY - SEGMENT_SNAPSHOT_TIME + TRADING_DAY_START)
    overnight_trades = book.trades.filter(is_trade() & is_closed() & in_gap).withColumn(
        "trading_day", utc_date(to_trading_epoch("closing_time") + DAY)
    )
    return (
        aggregate_pnl_by_account(overnight_trades, book, "trading_day")
        .groupBy("trading_day")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            count("*").alias("account_count"),
            coalesce_zero(F.sum("pnl_eur")).alias("pnl_eur"),
        )
    )


def audit_sample(
    spark: SparkSession, source: Source, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of closed ledger rows, `size` per month and `cmd`.

    Rows are ranked by a hash of their ticket and `seed`, so the sample is independent of row order.
    """
    strata_cols = ["closing_month", "cmd"]
    closed_rows = (
        Book.of(spark, source)
        .trades.filter(is_trade_or_cash() & is_closed())
        .select(
            utc_month("closing_time").alias("closing_month"), "cmd", "ticket", "login"
        )
    )
    ticket_hash = xxhash64(lit(seed), "ticket")
    sample = top_n_per_group(
        closed_rows, strata_cols, [ticket_hash, "ticket"], size, "draw_number"
    )
    strata_counts = closed_rows.groupBy(*strata_cols).agg(
        count("*").alias("stratum_rows")
    )
    return sample.join(strata_counts, strata_cols).select(
        *strata_cols, "draw_number", "ticket", "login", "stratum_rows"
    )
