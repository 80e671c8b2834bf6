"""Enrich ledger rows with account, exchange rate and instrument data.

The accounts table grows with the business, and the ledger can be heavily skewed towards one login.
Reports therefore pre-aggregate by account before joining when that reduces the row count, and use
a salted join otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnotnull, lit

from closebook.functions.accounts import ib_vs_retail, is_test_group, regulator
from closebook.functions.ledger import net_amount
from closebook.functions.money import exact_sum, to_eur
from closebook.operators.joins import broadcast_if_small, skew_join
from closebook.sources.book import Book


def real_accounts(book: Book) -> DataFrame:
    """Return the `login` and segment of every non-test user whose group has a currency."""
    return _with_segment(_non_test_users(book), book)


def join_real_accounts(df: DataFrame, book: Book) -> DataFrame:
    """Filter to real accounts and add their segment. Use for inputs with few rows per login."""
    return _with_segment(df.join(_non_test_users(book), "login"), book)


def join_real_accounts_by_row(
    df: DataFrame,
    book: Book,
    salt_cols: Sequence[str] = ("ticket",),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Filter to real accounts and add their segment, salting skewed logins by `salt_cols`."""
    joined = skew_join(
        df, _non_test_users(book), ["login"], salt_cols, sample_from=sample_from
    )
    return _with_segment(joined, book)


def join_any_account(df: DataFrame, book: Book) -> DataFrame:
    """Left join `is_user`, `group_name` and `currency`. Use for inputs with few rows per login."""
    users = book.users.select("login", "group_name", lit(True).alias("is_user"))
    return (
        df.join(users, "login", "left")
        .join(broadcast_if_small(book.account_groups), "group_name", "left")
        .withColumn("is_user", isnotnull("is_user"))
    )


def join_live_rates(df: DataFrame, book: Book) -> DataFrame:
    """Add today's `fx_to_eur` for each row's currency, or null if there is no rate."""
    return df.join(broadcast_if_small(book.live_rates), "currency", "left")


def filter_listed_symbols(df: DataFrame, book: Book) -> DataFrame:
    """Filter to listed symbols with a semi join, so duplicate instruments do not multiply rows."""
    return df.join(
        broadcast_if_small(book.instruments.select("symbol")), "symbol", "left_semi"
    )


def flag_listed_symbols(df: DataFrame, book: Book) -> DataFrame:
    """Add `is_listed`, which is true if the row's symbol is in the instruments table."""
    listed = book.instruments.select("symbol", lit(True).alias("is_listed")).distinct()
    flagged = df.join(broadcast_if_small(listed), "symbol", "left")
    return flagged.withColumn("is_listed", isnotnull("is_listed"))


def aggregate_pnl_by_account(
    trades: DataFrame, book: Book, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Compute `trade_count`, `pnl_eur` and `extra_aggs`, grouped by real account and `keys`."""
    totals = _aggregate_trades(trades, ("login", *keys), extra_aggs)
    return _with_pnl_eur(join_real_accounts(totals, book), book)


def aggregate_pnl_by_currency(trades: DataFrame, book: Book, *keys: str) -> DataFrame:
    """Compute `trade_count` and `pnl_eur` for real accounts, grouped by currency and `keys`.

    Use for high-cardinality keys, where an account has about one trade per group.
    """
    return _with_pnl_eur(aggregate_net_by_currency(trades, book, *keys), book)


def aggregate_net_by_currency(trades: DataFrame, book: Book, *keys: str) -> DataFrame:
    """Compute `trade_count` and unconverted `net` for real accounts by currency and `keys`."""
    return _aggregate_trades(
        join_real_accounts_by_row(trades, book), ("currency", *keys), {}
    )


def _aggregate_trades(
    trades: DataFrame, keys: tuple[str, ...], extra_aggs: dict[str, Column]
) -> DataFrame:
    return (
        trades.withColumn("net", net_amount())
        .groupBy(*keys)
        .agg(
            count("*").alias("trade_count"),
            exact_sum("net").alias("net"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def _with_pnl_eur(totals: DataFrame, book: Book) -> DataFrame:
    return join_live_rates(totals, book).withColumn("pnl_eur", to_eur("net"))


def _non_test_users(book: Book) -> DataFrame:
    return book.users.filter(~is_test_group())


def _with_segment(df: DataFrame, book: Book) -> DataFrame:
    groups = book.account_groups.filter(isnotnull("currency")).withColumn(
        "regulator", regulator()
    )
    return (
        df.join(broadcast_if_small(groups), "group_name")
        .withColumn("ib_vs_retail", ib_vs_retail())
        .drop("group_name", "agent_account")
    )
