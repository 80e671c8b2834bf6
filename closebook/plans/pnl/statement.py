"""Account statements: each account's ledger rows aggregated into buckets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, when

from closebook.functions.accounts import IB_VS_RETAIL, IS_TEST_GROUP, REGULATOR
from closebook.functions.ledger import (
    BOOKED_AMOUNT,
    COUNTS_IN_EQUITY,
    STATEMENT_BUCKET,
    booked_amount,
    cash_kind,
    counts_in_equity,
    is_trade_or_cash,
    is_closed,
    is_open,
    is_trade,
)
from closebook.functions.money import (
    cast_decimals_to_double,
    exact_parts_sql,
    exact_sum,
    exact_sum_sql,
    coalesce_zero,
)
from closebook.plans.enrich import join_real_accounts
from closebook.rules import BUY, SEGMENT
from closebook.sources.book import Book, Source
from closebook.sources.schemas import CASH_BUCKETS, STATEMENT_BUCKETS
from closebook.sources.views import define_view

STATEMENT_VIEW = "account_statement"


def extract_postings(trades: DataFrame) -> DataFrame:
    """Filter the ledger to trade and cash rows, and add `cash_kind` and `amount`."""
    return trades.filter(is_trade_or_cash()).withColumns(
        {"cash_kind": cash_kind(), "amount": booked_amount()}
    )


def pre_aggregate_postings(postings: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate postings without changing the result of any statement or snapshot.

    Sells are grouped with buys and `closing_time` is reduced to its sign, since statements and
    snapshots need no finer detail.
    """
    cmd = when(is_trade(), BUY).otherwise(col("cmd")).alias("cmd")
    grouped = postings.groupBy(
        "login",
        cmd,
        "symbol",
        "cash_kind",
        signum("closing_time").alias("closing_time"),
        *extra_keys,
    )
    return cast_decimals_to_double(grouped.agg(exact_sum("amount").alias("amount")))


def compute_bucket_totals(postings: DataFrame, *buckets: str) -> DataFrame:
    """Sum the given statement buckets and `equity` (all nine buckets) per login, as decimals."""
    return (
        postings.filter(counts_in_equity())
        .groupBy("login")
        .agg(
            *(
                coalesce_zero(exact_sum("amount", _is_in_bucket(bucket))).alias(bucket)
                for bucket in buckets
            ),
            coalesce_zero(exact_sum("amount")).alias("equity"),
        )
    )


def _is_in_bucket(bucket: str) -> Column:
    if bucket in CASH_BUCKETS:
        return col("cash_kind") == bucket
    return (
        is_trade()
        & {"open_trade_totals": is_open, "close_trade_totals": is_closed}[bucket]()
    )


def build_statements(postings: DataFrame, book: Book) -> DataFrame:
    """Build a statement for each real account that has postings, with amounts as decimals."""
    profiles = book.account_mappings.groupBy("login").agg(
        F.min("player_id").alias("player_id")
    )
    return (
        join_real_accounts(compute_bucket_totals(postings, *STATEMENT_BUCKETS), book)
        .join(profiles, "login", "left")
        .select("player_id", "login", *SEGMENT, *STATEMENT_BUCKETS, "equity")
    )


def compute_equity_and_pnl(postings: DataFrame) -> DataFrame:
    """Compute `equity` and lifetime `pnl` (equity minus deposits) per login, as decimals."""
    totals = compute_bucket_totals(postings, "deposits")
    return totals.selectExpr("login", "equity", "equity - deposits AS pnl")


def standings(book: Book, postings: DataFrame | None = None) -> DataFrame:
    """Return `equity` and lifetime `pnl` for each account that has a statement."""
    postings = extract_postings(book.trades) if postings is None else postings
    return join_real_accounts(compute_equity_and_pnl(postings), book).drop(*SEGMENT)


def publish_statement(book: Book) -> None:
    """Create the `account_statement` view, which reflects ledger changes without a refresh."""
    conditions = {bucket: f"bucket = '{bucket}'" for bucket in STATEMENT_BUCKETS}
    sum_exprs = ", ".join(
        f"CAST(coalesce({exact_sum_sql(condition)}, 0) AS DOUBLE) AS {name}"
        for name, condition in (conditions | {"equity": "true"}).items()
    )
    query = f"""
        WITH postings AS (
            SELECT login, {STATEMENT_BUCKET} AS bucket, {BOOKED_AMOUNT} AS amount
            FROM {book.sql_name("trades")} WHERE {COUNTS_IN_EQUITY}
        ), parts AS (
            SELECT login, bucket, {exact_parts_sql("amount")} FROM postings
        ), profiles AS (
            SELECT login, min(player_id) AS player_id
            FROM {book.sql_name("account_mappings")} GROUP BY login
        )
        SELECT profiles.player_id, login, {REGULATOR} AS regulator, {IB_VS_RETAIL} AS ib_vs_retail,
            groups.currency, totals.* EXCEPT (login)
        FROM (SELECT login, {sum_exprs} FROM parts GROUP BY login) AS totals
        JOIN {book.sql_name("users")} AS users USING (login)
        JOIN {book.sql_name("account_groups")} AS groups USING (group_name)
        LEFT JOIN profiles USING (login)
        WHERE NOT {IS_TEST_GROUP} AND groups.currency IS NOT NULL
    """
    define_view(book.spark, STATEMENT_VIEW, query)


def account_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return deposits, bonuses, fees, interest, trade results and equity for each real account.

    Amounts are in account currency and cover the whole ledger. The statement is also published as
    the view `account_statement`, which is computed from the ledger whenever it is read.
    """
    publish_statement(Book.of(spark, source))
    return spark.table(STATEMENT_VIEW)
