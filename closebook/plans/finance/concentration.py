"""P&L concentration across accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnotnull, max_by

from closebook.functions.ledger import counts_in_equity, is_trade
from closebook.functions.money import cast_decimals_to_double, round_to_cents
from closebook.operators.scan import Frame, row_count, with_window_aggregates, sum_of
from closebook.plans.enrich import aggregate_pnl_by_account
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize


def pnl_concentration(
    spark: SparkSession, source: Source, bands: int = 100
) -> DataFrame:
    """Bucket accounts into `bands` equal-sized bands by ascending lifetime trading P&L in EUR."""
    book = Book.of(spark, source)
    account_pnl = materialize(
        aggregate_pnl_by_account(
            book.trades.filter(is_trade() & counts_in_equity()), book
        )
        .filter(isnotnull("pnl_eur"))
        .select("login", round_to_cents("pnl_eur").alias("pnl"))
    )
    ranked = with_window_aggregates(
        account_pnl,
        keys=[],
        order=["pnl", "login"],
        number=row_count(),
        accounts=row_count(Frame.ALL),
        cumulative_pnl=sum_of(col("pnl")),
    )
    band = ceil(col("number") * bands / col("accounts")).cast("int")
    return cast_decimals_to_double(
        ranked.groupBy(band.alias("band")).agg(
            count("*").alias("account_count"),
            F.min("pnl").alias("lowest_pnl"),
            F.max("pnl").alias("highest_pnl"),
            F.sum("pnl").alias("band_pnl"),
            max_by("cumulative_pnl", "number").alias("cumulative_pnl"),
        )
    )
