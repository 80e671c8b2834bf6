"""Date and time helpers that use epoch arithmetic to stay independent of the session time zone."""

import os
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    trunc,
    unix_date,
)

from closebook.rules import TRADING_DAY_START

HOUR = 3600
DAY = 24 * HOUR

# Schedulers can set this environment variable (YYYY-MM-DD) to override the run date for backfills.
TODAY_VARIABLE = "CLOSEBOOK_TODAY"


def today(zone: str = "UTC") -> date:
    """Return the default run date: the environment override if set, otherwise today in `zone`."""
    if override := os.environ.get(TODAY_VARIABLE):
        return date.fromisoformat(override)
    return datetime.now(ZoneInfo(zone)).date()


def to_epoch_seconds(day: date, seconds: int = 0, zone: str = "UTC") -> int:
    """Convert the wall-clock time `seconds` past midnight on `day` in `zone` to epoch seconds.

    Comparing a raw time column with this value allows predicate pushdown to the Parquet scan.
    """
    midnight = datetime.combine(day, time(), ZoneInfo(zone))
    return int((midnight + timedelta(seconds=seconds)).timestamp())


def time_bucket(epoch: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the `bucket_seconds`-wide time bucket, counted from the Unix epoch."""
    return floor((col(epoch) if isinstance(epoch, str) else epoch) / bucket_seconds)


def utc_date(epoch: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(time_bucket(epoch, DAY).cast("int"))


def utc_month(epoch: Column | str) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(utc_date(epoch), "month")


def to_trading_epoch(epoch_col: str) -> Column:
    """Shift epoch seconds so that each trading day (end-inclusive) starts at midnight."""
    return col(epoch_col) - (TRADING_DAY_START + 1)


def ceil_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch seconds, rounding up."""
    micros = f"unix_micros({timestamp_col})"
    return expr(f"({micros} + pmod(-{micros}, 1000000)) div 1000000")


def lag_by_days(
    value_col: str, days: int, keys: Sequence[str], date_col: str
) -> Column:
    """Return `value_col` from exactly `days` days earlier, assuming one row per key and date.

    Unlike `lag`, this returns null if that date is missing rather than using an older row.
    """
    window = Window.partitionBy(*keys).orderBy(unix_date(date_col))
    return F.max(value_col).over(window.rangeBetween(-days, -days))
