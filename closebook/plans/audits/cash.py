"""Audits of deposits, withdrawals, fees and the comments used to classify them."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from closebook.functions.clock import DAY, time_bucket, utc_month
from closebook.functions.ledger import (
    is_cash,
    is_closed,
    is_inactivity_fee,
    is_live_adjustment,
    is_trade,
    is_transfer,
)
from closebook.functions.money import cast_decimals_to_double, exact_sum, coalesce_zero
from closebook.operators.asof import asof_join
from closebook.operators.joins import skew_join
from closebook.operators.scan import Frame, max_of, min_of, with_window_aggregates
from closebook.plans.enrich import join_real_accounts
from closebook.rules import BALANCE, DORMANCY_DAYS
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize


def adjustment_rule_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cash rows by month, currency and P&L treatment under the live and nightly rules.

    Rows with `in_nightly` but not `in_live` are missing from the live graph.
    """
    book = Book.of(spark, source)
    per_login = (
        book.trades.filter(is_cash() & is_closed())
        .groupBy(
            "login",
            utc_month("closing_time").alias("closing_month"),
            "cmd",
            is_live_adjustment().alias("in_live"),
            (~is_transfer()).alias("in_nightly"),
        )
        .agg(count("*").alias("row_count"), exact_sum("profit").alias("amount"))
    )
    return cast_decimals_to_double(
        join_real_accounts(per_login, book)
        .groupBy("closing_month", "currency", "cmd", "in_live", "in_nightly")
        .agg(
            F.sum("row_count").alias("row_count"),
            coalesce_zero(F.sum("amount")).alias("amount"),
        )
    )


def cash_comment_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Group balance comments by normalised pattern to find misspelt fees and false matches."""
    comment_counts = (
        Book.of(spark, source)
        .trades.filter(col("cmd") == BALANCE)
        .groupBy("cmd", "comment", "login")
        .agg(count("*").alias("row_count"), F.min("ticket").alias("first_ticket"))
    )
    return comment_counts.groupBy(
        _comment_pattern().alias("comment_pattern"),
        (~is_transfer()).alias("is_adjustment"),
    ).agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("login").alias("account_count"),
        count_distinct("comment").alias("spellings"),
        F.min("first_ticket").alias("first_ticket"),
    )


def _comment_pattern() -> Column:
    """Normalise the comment: lowercase A-Z, replace numbers with "9" and collapse whitespace."""
    text = coalesce("comment", lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return trim(
        regexp_replace(regexp_replace(lowercased, "[0-9]+", "9"), r"[ \t\r\n]+", " ")
    )


def inactivity_fee_audit(
    spark: SparkSession, source: Source, dormancy_days: int = DORMANCY_DAYS
) -> DataFrame:
    """Join each inactivity fee to the last trade opened before it, flagging active clients."""
    is_fee = is_inactivity_fee() & is_closed() & (col("profit") < 0)
    is_opening = is_trade() & (col("opening_time") > 0)
    event_time = when(is_trade(), col("opening_time")).otherwise(col("closing_time"))
    events = materialize(
        Book.of(spark, source)
        .trades.filter(is_fee | is_opening)
        .select(
            "ticket",
            "login",
            when(~is_trade(), col("profit")).alias("profit"),
            event_time.alias("time"),
        )
    )
    fees = materialize(events.filter("profit IS NOT NULL"))
    fee_logins = materialize(fees.select("login").distinct())
    all_openings = events.filter("profit IS NULL").drop("profit")
    openings = materialize(
        skew_join(all_openings, fee_logins, ["login"], ["ticket"], "left_semi")
    )
    idle_days = time_bucket(col("time") - col("latest.time"), DAY)
    return asof_join(fees, openings, ["login"], "time", tiebreak=["ticket"]).select(
        "ticket",
        "login",
        "profit",
        col("latest.ticket").alias("last_trade_ticket"),
        idle_days.alias("idle_days"),
        (idle_days < dormancy_days).eqNullSafe(True).alias("too_early"),
    )


def double_cash_postings(
    spark: SparkSession, source: Source, max_gap: int = 60
) -> DataFrame:
    """Find duplicate cash rows posted under a new ticket within `max_gap` seconds.

    Every duplicate in a chain references the chain's first ticket, regardless of chain length.
    """
    match_cols = ["login", "cmd", "profit", "comment"]
    order_cols = ["closing_time", "ticket"]
    closing_time = col("closing_time")
    cash = Book.of(spark, source).trades.filter(
        is_cash() & is_closed() & (col("profit") != 0)
    )
    with_adjacent_times = with_window_aggregates(
        cash.select(*match_cols, *order_cols),
        match_cols,
        order_cols,
        previous=max_of(closing_time, Frame.BEFORE),
        following=min_of(closing_time, Frame.AFTER),
    )
    gap = closing_time - col("previous")
    is_duplicate = (gap <= max_gap).eqNullSafe(True)
    has_later_duplicate = col("following") - closing_time <= max_gap
    duplicate_chains = with_window_aggregates(
        materialize(with_adjacent_times.filter(is_duplicate | has_later_duplicate)),
        match_cols,
        order_cols,
        original=max_of(when(~is_duplicate, struct(*order_cols))),
    )
    return duplicate_chains.filter(is_duplicate).select(
        "ticket",
        "login",
        "profit",
        col("original.ticket").alias("original_ticket"),
        gap.alias("gap_seconds"),
    )
