"""Load the raw ledger and quarantine rows that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.types import StringType, StructType

from closebook.functions.clock import utc_month
from closebook.functions.ledger import is_closed, is_amount_missing
from closebook.operators.joins import skew_join
from closebook.operators.rows import first_matching_label
from closebook.rules import BUY, CREDIT
from closebook.sources.book import Book, Source
from closebook.sources.schemas import TRADES
from closebook.sources.versioned import VersionedTable
from closebook.sources.workspace import resolve_store

ACCEPTED = "accepted"


class LoadedLedger:
    """The ledger table and its quarantine.

    Both are written in one commit as the partitions `destination=ledger` and
    `destination=quarantine`, so the raw ledger is read once and they always reflect the same load.
    """

    def __init__(self, spark: SparkSession, store: str):
        schema = (
            StructType(list(TRADES))
            .add("outcome", StringType())
            .add("destination", StringType())
        )
        self._table = VersionedTable(
            spark, f"{store}/loaded_ledger", schema, ["destination"]
        )

    def load(self, book: Book) -> None:
        """Validate the book's ledger and overwrite both partitions."""
        destination = when(col("outcome") == ACCEPTED, "ledger").otherwise("quarantine")
        self._table.replace(
            with_validation_outcome(book).withColumn("destination", destination)
        )

    def ledger(self) -> DataFrame:
        """Return the accepted rows, unchanged."""
        return self._table.read().filter("destination = 'ledger'").select(*TRADES.names)

    def quarantine(self) -> DataFrame:
        """Return the rejected rows, unchanged, with their validation `outcome`."""
        return (
            self._table.read().filter("destination = 'quarantine'").drop("destination")
        )


def with_validation_outcome(book: Book) -> DataFrame:
    """Return the ledger with an `outcome` column: each row's first failed check, or "accepted"."""
    users_df = book.users.select("login", lit(True).alias("is_user"))
    rejection_rules = {
        "bad_cmd": isnull("cmd") | ~col("cmd").between(BUY, CREDIT),
        "bad_closing_time": isnull("closing_time") | (col("closing_time") < 0),
        "missing_amount": is_amount_missing(),
        "unknown_login": isnull("is_user"),
    }
    df = skew_join(book.trades, users_df, ["login"], spread_by=["ticket"], how="left")
    return df.select(
        *TRADES.names, first_matching_label(rejection_rules, ACCEPTED).alias("outcome")
    )


def ledger_load(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Store valid ledger rows, quarantine invalid ones, and count both by outcome and month."""
    loaded = LoadedLedger(spark, resolve_store(spark, store))
    loaded.load(Book.of(spark, source))
    stored_df = (
        loaded.ledger()
        .withColumn("outcome", lit(ACCEPTED))
        .unionByName(loaded.quarantine())
    )
    closing_month = when(is_closed(), utc_month("closing_time"))
    return stored_df.groupBy("outcome", closing_month.alias("closing_month")).agg(
        count("*").alias("row_count"),
        F.min("ticket").alias("first_ticket"),
        F.max("ticket").alias("last_ticket"),
    )
