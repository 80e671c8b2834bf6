"""Reports on accounts linked by shared profiles or matching trading patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    nullif,
)

from closebook.functions.ledger import is_closed, is_trade
from closebook.functions.money import to_eur
from closebook.operators.components import connected_components
from closebook.operators.joins import skew_join
from closebook.operators.proximity import proximity_self_join
from closebook.plans.enrich import join_live_rates, join_real_accounts
from closebook.plans.pnl.statement import compute_equity_and_pnl, extract_postings
from closebook.rules import BUY, SELL
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group logins into clients using connected components over shared profiles.

    Each login is linked only to the smallest login in each of its profiles (the anchor), which
    yields the same components as linking every pair of logins in a profile.
    """
    profile = nullif("player_id", lit("")).alias("profile")
    memberships = Book.of(spark, source).account_mappings.select("login", profile)
    anchors = (
        memberships.dropna().groupBy("profile").agg(F.min("login").alias("anchor"))
    )
    edges = materialize(
        skew_join(
            memberships.distinct(),
            anchors,
            ["profile"],
            ["login"],
            "left",
            sample_from=memberships,
        )
    )
    components = connected_components(edges.selectExpr("login AS a", "anchor AS b"))
    logins = materialize(
        edges.groupBy("login")
        .agg(count_if(col("anchor") == col("login")).alias("profiles_anchored"))
        .join(components.withColumnRenamed("node", "login"), "login", "left")
        .withColumn("component", coalesce("component", "login"))
    )
    clients = logins.groupBy("component").agg(
        F.min("login").alias("client_login"),
        count("*").alias("login_count"),
        F.sum("profiles_anchored").alias("profile_count"),
    )
    return skew_join(logins, clients, ["component"], spread_by=["login"]).select(
        "login", "client_login", "login_count", "profile_count"
    )


def client_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Sum equity and lifetime P&L in EUR across each client's real accounts.

    Gains on one login offset losses on another. Accounts whose currency has no exchange rate are
    counted as unpriced and do not contribute to the EUR totals.
    """
    book = Book.of(spark, source)
    accounts = join_real_accounts(
        compute_equity_and_pnl(extract_postings(book.trades)), book
    )
    return (
        join_live_rates(accounts, book)
        .join(linked_accounts(spark, book), "login", "left")
        .groupBy(coalesce("client_login", "login").alias("client_login"))
        .agg(
            count("*").alias("account_count"),
            count_if(isnull("fx_to_eur")).alias("unpriced_count"),
            F.sum(to_eur("equity")).alias("equity_eur"),
            F.sum(to_eur("pnl")).alias("pnl_eur"),
        )
    )


def mirrored_trade_pairs(
    spark: SparkSession, source: Source, seconds: int = 5, min_matches: int = 3
) -> DataFrame:
    """Find accounts that repeatedly open and close matching trades within `seconds` of each other.

    Same-side matches suggest copy trading; opposite-side matches suggest hedging for bonus abuse.
    """
    trades = (
        Book.of(spark, source)
        .trades.filter(is_trade() & is_closed() & (col("opening_time") > 0))
        .dropna(subset=["symbol", "volume"])
        .groupBy("login", "symbol", "volume", "opening_time", "closing_time")
        .agg(
            count_if(col("cmd") == BUY).alias("buys"),
            count_if(col("cmd") == SELL).alias("sells"),
        )
    )
    matches = proximity_self_join(
        materialize(trades),
        equal=["symbol", "volume"],
        near=["opening_time", "closing_time"],
        within=seconds,
        owner="login",
    )
    return (
        matches.groupBy(
            col("a.login").alias("login_a"), col("b.login").alias("login_b")
        )
        .agg(
            expr("sum(a.buys * b.buys + a.sells * b.sells)").alias("same_side"),
            expr("sum(a.buys * b.sells + a.sells * b.buys)").alias("opposite_side"),
            count_distinct("symbol").alias("symbol_count"),
        )
        .filter(col("same_side") + col("opposite_side") >= min_matches)
    )
