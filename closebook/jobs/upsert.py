"""Incrementally update the stored ledger and per-account equity from the change feed."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, StructType

from closebook.functions.ledger import (
    booked_amount,
    counts_in_equity,
    is_open,
    is_trade,
)
from closebook.functions.money import (
    MONEY,
    cast_decimals_to_double,
    exact_sum,
    coalesce_zero,
)
from closebook.operators.merge import build_increment_revision, build_upsert_revision
from closebook.sources.book import Book, Source
from closebook.sources.keyed import SIGN, KeyedTable
from closebook.sources.schemas import TRADES
from closebook.sources.stripes import StripePartitioner
from closebook.sources.workspace import resolve_store

# Ticket IDs increase over time and most changes affect recent ones, so a merge reads few stripes.
BY_TICKET = StripePartitioner("ticket", 2**24)
BY_LOGIN = StripePartitioner("login", 2**18)

# Ledger columns that neither live report reads.
DEALING_DETAILS = ("symbol", "volume", "opening_time")

_EQUITY_SCHEMA = (
    f"login BIGINT NOT NULL, equity {MONEY}, open_trades BIGINT, ledger_rows BIGINT,"
    f" starting_equity {MONEY}"
)


class StoredLedger:
    """A table of the highest known version of each ticket, initialized from a book's ledger.

    Deleted tickets are kept as tombstones so that a late-arriving older change cannot restore
    them. Columns listed in `without` are not stored.
    """

    def __init__(self, book: Book, store: str, without: Collection[str] = ()):
        fields = [field for field in TRADES if field.name not in without]
        schema = StructType(fields).add("is_deleted", BooleanType(), nullable=False)
        self.table = KeyedTable(
            book.spark, f"{store}/ledger", schema, ["ticket"], BY_TICKET
        )
        self.table.create_if_absent(
            lambda: book.trades.withColumn("is_deleted", lit(False))
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Apply inserts, updates and deletes. Only changed tickets are written."""
        self.table.revise(
            build_upsert_revision(
                self.table, changes_df.select(*self.table.schema.names)
            )
        )

    def read(self) -> DataFrame:
        """Return the current ledger, excluding tombstones."""
        return self.table.read().filter("NOT is_deleted").drop("is_deleted")

    def movements_after(self, version: int) -> list[tuple[int, DataFrame]]:
        """Return (version, signed rows removed and added) for each merge after `version`."""
        return [
            (merge_version, delta_df.filter("NOT is_deleted"))
            for merge_version, delta_df in self.table.revisions_after(version)
        ]


def ledger_upsert(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored ledger and return the ledger.

    The highest version of each ticket is kept, so the merge is idempotent and batches can be
    applied in any order.
    """
    book = Book.of(spark, source)
    ledger = StoredLedger(book, resolve_store(spark, store))
    ledger.merge(book.trade_changes)
    return ledger.read()


def account_equity_refresh(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Incrementally refresh per-account equity from the change feed and report the changes.

    The full ledger is aggregated only when the equity table is created, and `equity_before` refers
    to that baseline. After that, each merge's deltas are applied only to the affected accounts.
    """
    book = Book.of(spark, source)
    store = resolve_store(spark, store)
    ledger = StoredLedger(book, store)
    equity_table = KeyedTable(
        spark, f"{store}/account_equity", _EQUITY_SCHEMA, ["login"], BY_LOGIN
    )
    equity_table.create_if_absent(
        lambda: _aggregate_equity(ledger.read(), lit(1)).withColumn(
            "starting_equity", col("equity")
        ),
        ledger.table.version,
    )

    ledger.merge(book.trade_changes)
    for version, delta_df in ledger.movements_after(equity_table.version):
        equity_table.revise(
            build_increment_revision(
                equity_table, _aggregate_equity(delta_df, col(SIGN))
            ),
            version,
        )

    return cast_decimals_to_double(
        equity_table.read()
        .filter("starting_equity IS NOT NULL OR ledger_rows > 0")
        .select(
            "login",
            coalesce_zero("starting_equity").alias("equity_before"),
            col("equity").alias("equity_after"),
            (col("equity") - coalesce_zero("starting_equity")).alias("equity_change"),
            "open_trades",
        )
    )


def _aggregate_equity(df: DataFrame, sign: Column) -> DataFrame:
    return (
        df.withColumn("amount", booked_amount() * sign)
        .groupBy("login")
        .agg(
            coalesce_zero(exact_sum("amount", counts_in_equity())).alias("equity"),
            coalesce_zero(F.sum(when(is_trade() & is_open(), sign))).alias(
                "open_trades"
            ),
            F.sum(sign).alias("ledger_rows"),
        )
    )
