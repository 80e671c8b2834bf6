"""Helpers for building small test books. All accounts, profiles and comments are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.sources.schemas import INPUTS

TODAY = date(2024, 1, 30)
MIDNIGHT = 1706572800
DAY_START = MIDNIGHT + 7200
DAY = 86400


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def trade(ticket: int, profit: float | None = 0.0, **overrides) -> dict:
    """Build a ledger row, defaulting to a buy for login 1 that closed today with no charges."""
    return {
        "ticket": ticket,
        "version": 1,
        "login": 1,
        "cmd": 0,
        "symbol": "AAA",
        "volume": 100,
        "profit": profit,
        "commission": 0.0,
        "storage": 0.0,
        "opening_time": MIDNIGHT - DAY,
        "closing_time": DAY_START + 1,
        "record_time": DAY_START + 1,
        "comment": None,
    } | overrides


def cash(
    ticket: int, profit: float | None, comment: str | None = None, **overrides
) -> dict:
    """Build a ledger row for a balance operation."""
    return (
        trade(ticket, profit, cmd=6, symbol=None, volume=0, comment=comment) | overrides
    )


def change(row: dict, version: int, **overrides) -> dict:
    """Build a change feed record for the given version of a ledger row."""
    cdc_metadata = {
        "version": version,
        "is_deleted": False,
        "arrived_at": utc_datetime(MIDNIGHT),
    }
    return row | cdc_metadata | overrides


def statement(
    statement_date: date, login: int, equity: float | None, deposits=0.0, **overrides
) -> dict:
    """Build an account history row."""
    row = {
        "effective_date": statement_date,
        "login": login,
        "equity": equity,
        "deposits": deposits,
    }
    return row | {"regulator": "CY"} | overrides


ONE_EURO_ACCOUNT = {
    "users": [(1, "CY-eur", 0)],
    "account_groups": [("CY-eur", "EUR")],
    "live_rates": [("EUR", 1.0)],
    "instruments": [("AAA", None)],
    "account_mappings": [(1, "EUR", "profile-1")],
}


def _arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def add_file(directory: Path, table_name: str, rows: list) -> None:
    """Append rows of an input table to `directory` as a new Parquet part file."""
    directory.mkdir(parents=True, exist_ok=True)
    part_number = len(list(directory.iterdir()))
    pq.write_table(
        _arrow_table(rows, INPUTS[table_name]),
        directory / f"part-{part_number}.parquet",
    )


def write_book(directory: Path, **tables: list) -> str:
    """Write a book as Parquet. Omitted tables are empty or default to one EUR account, login 1."""
    for name in INPUTS:
        add_file(
            directory / f"{name}.parquet",
            name,
            (ONE_EURO_ACCOUNT | tables).get(name, []),
        )
    return str(directory)
