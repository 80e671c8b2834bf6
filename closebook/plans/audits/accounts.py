"""Audits for accounts with incorrect or missing values in the live account report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    expr,
    isnull,
    when,
)

from closebook.functions.clock import today
from closebook.functions.money import is_material, coalesce_zero
from closebook.operators.rows import explode_labels
from closebook.plans.enrich import join_live_rates, real_accounts
from closebook.plans.pnl.periods import read_baselines
from closebook.plans.pnl.statement import standings
from closebook.rules import PERIOD_DAYS
from closebook.sources.book import Book, Source


def account_mapping_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find real accounts whose EUR amounts are missing, duplicated or use the wrong currency."""
    book = Book.of(spark, source)
    mapping_stats = (
        join_live_rates(book.account_mappings, book)
        .groupBy("login")
        .agg(
            count("*").alias("mapping_rows"),
            count("currency").alias("with_currency"),
            count_if(col("fx_to_eur") > 0).alias("with_rate"),
            F.min("currency").alias("first_currency"),
            F.max("currency").alias("last_currency"),
        )
    )
    problem_conditions = {
        "unmapped": isnull("mapping_rows"),
        "no_currency": expr("with_currency = 0"),
        "multiplied": expr("with_currency > 1"),
        "other_currency": expr(
            "first_currency != currency OR last_currency != currency"
        ),
        "no_rate": expr("with_rate < with_currency"),
    }
    accounts = real_accounts(book).join(mapping_stats, "login", "left")
    return explode_labels(accounts, "problem", problem_conditions).select(
        "login",
        "problem",
        col("currency").alias("group_currency"),
        coalesce_zero("mapping_rows").alias("mapping_rows"),
    )


def period_dropouts(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Find accounts excluded from a period for having a current P&L or a baseline, but not both."""
    as_of = as_of or today()
    book = Book.of(spark, source)
    accounts = standings(book).join(read_baselines(book, as_of), "login", "full")
    is_live = is_material("pnl").eqNullSafe(True)
    dropout_conditions = {
        period: is_live
        != array_contains("baselines.effective_period", period).eqNullSafe(True)
        for period in PERIOD_DAYS
    }
    return explode_labels(accounts, "effective_period", dropout_conditions).select(
        "effective_period",
        "login",
        when(is_live, "no_baseline").otherwise("not_live").alias("reason"),
        col("pnl").cast("double").alias("current_pnl"),
    )
