"""Declared schemas of the input tables. Columns named `*_time` hold epoch seconds."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of an account statement that add up to its equity.
CASH_BUCKETS = (
    "deposits",
    "balance_from_bonus",
    "bonus",
    "balance_fixed",
    "inactivity_fee",
    "interest",
    "brokeree_fee",
)
STATEMENT_BUCKETS = (*CASH_BUCKETS, "open_trade_totals", "close_trade_totals")

TRADES = (
    StructType()
    .add("ticket", LongType(), nullable=False)
    .add("version", LongType(), nullable=False)
    .add("login", LongType(), nullable=False)
    .add("cmd", IntegerType())
    .add("symbol", StringType())
    .add("volume", IntegerType())
    .add("profit", DoubleType())
    .add("commission", DoubleType())
    .add("storage", DoubleType())
    .add("opening_time", LongType())
    .add("closing_time", LongType())
    .add("record_time", LongType(), nullable=False)
    .add("comment", StringType())
)

TRADE_CHANGES = (
    StructType(list(TRADES))
    .add("is_deleted", BooleanType(), nullable=False)
    .add("arrived_at", TimestampType(), nullable=False)
)

USERS = (
    StructType()
    .add("login", LongType(), nullable=False)
    .add("group_name", StringType())
    .add("agent_account", LongType())
)

ACCOUNT_GROUPS = (
    StructType()
    .add("group_name", StringType(), nullable=False)
    .add("currency", StringType())
)

INSTRUMENTS = StructType().add("symbol", StringType()).add("description", StringType())

LIVE_RATES = (
    StructType()
    .add("currency", StringType(), nullable=False)
    .add("fx_to_eur", DoubleType())
)

RATE_TICKS = (
    StructType()
    .add("tick_id", LongType(), nullable=False)
    .add("currency", StringType())
    .add("quoted_at", TimestampType(), nullable=False)
    .add("fx_to_eur", DoubleType())
)

ACCOUNT_MAPPINGS = (
    StructType()
    .add("login", LongType(), nullable=False)
    .add("currency", StringType())
    .add("player_id", StringType())
)

ACCOUNT_HISTORY = StructType(
    [
        StructField("effective_date", DateType(), nullable=False),
        StructField("player_id", StringType()),
        StructField("login", LongType(), nullable=False),
        StructField("regulator", StringType(), nullable=False),
        StructField("ib_vs_retail", StringType()),
        StructField("currency", StringType()),
        *(StructField(bucket, DoubleType()) for bucket in STATEMENT_BUCKETS),
        StructField("equity", DoubleType()),
    ]
)

SEGMENT_HISTORY = (
    StructType()
    .add("effective_date", DateType(), nullable=False)
    .add("regulator", StringType(), nullable=False)
    .add("ib_vs_retail", StringType(), nullable=False)
    .add("currency", StringType(), nullable=False)
    .add("closed_pnl", DoubleType())
    .add("open_pnl", DoubleType())
)

INPUTS = {
    "trades": TRADES,
    "trade_changes": TRADE_CHANGES,
    "users": USERS,
    "account_groups": ACCOUNT_GROUPS,
    "instruments": INSTRUMENTS,
    "live_rates": LIVE_RATES,
    "rate_ticks": RATE_TICKS,
    "account_mappings": ACCOUNT_MAPPINGS,
    "account_history": ACCOUNT_HISTORY,
    "segment_history": SEGMENT_HISTORY,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate `df` against `schema` and select the declared columns in order, dropping others.

    Passing the schema to the reader is not enough, as it silently fills missing columns with nulls.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(*schema.names)
