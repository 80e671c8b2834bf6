"""Row-level ledger detail for drilling down into aggregated reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds, when

from closebook.functions.ledger import is_closed, is_open, ledger_pnl
from closebook.functions.money import round_to_money_scale, to_eur
from closebook.operators.rows import first_matching_label
from closebook.plans.enrich import (
    flag_listed_symbols,
    join_live_rates,
    join_real_accounts_by_row,
)
from closebook.rules import SEGMENT
from closebook.sources.book import Book, Source


def enriched_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger rows of real accounts, enriched with segment, trade state and P&L."""
    book = Book.of(spark, source)
    ledger = book.trades.select(
        "ticket", "login", "symbol", "closing_time", ledger_pnl().alias("pnl")
    )
    joined = join_live_rates(
        flag_listed_symbols(join_real_accounts_by_row(ledger, book), book), book
    )
    return joined.withColumn("ledger_pnl", round_to_money_scale("pnl")).select(
        "ticket",
        "login",
        *SEGMENT,
        "is_listed",
        first_matching_label(
            {"open": is_open(), "closed": is_closed()}, "unknown"
        ).alias("trade_state"),
        when(is_closed(), timestamp_seconds("closing_time")).alias("closed_at"),
        "ledger_pnl",
        to_eur("ledger_pnl").alias("pnl_eur"),
    )
