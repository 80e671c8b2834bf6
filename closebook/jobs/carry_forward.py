"""Year-end job that splits the ledger into an archive and a working ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructType

from closebook.functions.clock import to_epoch_seconds, today
from closebook.functions.ledger import booked_amount, is_closed, statement_bucket
from closebook.functions.money import (
    MONEY,
    cast_decimals_to_double,
    exact_sum,
    coalesce_zero,
)
from closebook.operators.rows import union_by_name
from closebook.sources.book import Book, Source
from closebook.sources.constraints import ConstraintError
from closebook.sources.schemas import TRADES
from closebook.sources.versioned import VersionedTable
from closebook.sources.workspace import resolve_store

ARCHIVE, WORKING = "archive", "working"
_SPLIT_SCHEMA = StructType(list(TRADES)).add("place", StringType())
_CARRIED_SCHEMA = (
    f"login BIGINT, bucket STRING, archived_rows BIGINT, carried_amount {MONEY}"
)


def ledger_carry_forward(
    spark: SparkSession,
    source: Source,
    cutoff: date | None = None,
    store: str | None = None,
) -> DataFrame:
    """Archive the rows settled before `cutoff`, and carry forward their totals per account.

    A row is settled if it was both closed and last written before the cutoff, which defaults to
    January 1 of the current year. The archive and working ledger are two partitions of one atomic
    write. Totals are stored only after validating that every ticket appears exactly once across
    the two. The source ledger is not modified. If interrupted, the job is safe to rerun.
    """
    trades_df = Book.of(spark, source).trades
    store = resolve_store(spark, store)
    cutoff_epoch = to_epoch_seconds(cutoff or today().replace(month=1, day=1))
    is_settled = is_closed() & (greatest("closing_time", "record_time") < cutoff_epoch)

    split_table = VersionedTable(
        spark, f"{store}/split_ledger", _SPLIT_SCHEMA, partition_by=["place"]
    )
    split_table.replace(
        trades_df.withColumn("place", when(is_settled, ARCHIVE).otherwise(WORKING))
    )
    stored_df = split_table.read()
    _validate_tickets(trades_df, stored_df)
    archive_df, working_df = (
        stored_df.filter(col("place") == partition) for partition in (ARCHIVE, WORKING)
    )

    totals_table = VersionedTable(spark, f"{store}/carried_totals", _CARRIED_SCHEMA)
    totals_table.replace(
        _aggregate_by_bucket(archive_df, "archived_rows", "carried_amount"),
        split_table.version,
    )

    combined_df = union_by_name(
        [
            totals_table.read(),
            _aggregate_by_bucket(working_df, "working_rows", "working_amount"),
        ]
    )
    sum_cols = ("archived_rows", "working_rows", "carried_amount")
    return cast_decimals_to_double(
        combined_df.groupBy("login", "bucket").agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in sum_cols),
            F.sum(coalesce("carried_amount", "working_amount")).alias("total_amount"),
        )
    )


def _aggregate_by_bucket(df: DataFrame, count_col: str, total_col: str) -> DataFrame:
    return (
        df.withColumns({"kind": statement_bucket(), "amount": booked_amount()})
        .groupBy("login", coalesce("kind", lit("none")).alias("bucket"))
        .agg(
            count("*").alias(count_col),
            coalesce_zero(exact_sum("amount", isnotnull("kind"))).alias(total_col),
        )
    )


def _validate_tickets(trades_df: DataFrame, stored_df: DataFrame) -> None:
    tickets_df = trades_df.selectExpr("ticket", "false AS is_stored").union(
        stored_df.selectExpr("ticket", "true")
    )
    checks_df = tickets_df.groupBy("ticket").agg(
        expr("count_if(is_stored) = 1 AND count(*) = 2 AS once")
    )
    if violation_count := checks_df.filter("NOT once").count():
        raise ConstraintError(
            "split_ledger", {"ticket is not held exactly once": violation_count}
        )
