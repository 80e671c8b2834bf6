"""The broker's daily cycle: live P&L, nightly segment snapshot and date rollover."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    from_utc_timestamp,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from closebook.functions.clock import DAY, today
from closebook.functions.ledger import (
    booked_amount,
    counts_in_equity,
    is_cash,
    is_closed,
    is_live_adjustment,
    is_open,
    is_trade,
    ledger_pnl,
)
from closebook.functions.money import MONEY, cast_decimals_to_double, exact_sum
from closebook.jobs.histories import SEGMENT_HISTORY
from closebook.jobs.upsert import DEALING_DETAILS
from closebook.jobs.version_history import WAS_EVER_EFFECTIVE, VersionHistory
from closebook.operators.rows import union_by_name
from closebook.plans.enrich import join_real_accounts
from closebook.plans.pnl import broker
from closebook.rules import SEGMENT, SEGMENT_SNAPSHOT_TIME, TRADING_DAY_START
from closebook.sources.book import Book, Source
from closebook.sources.history import DATE, HistoryTable
from closebook.sources.keyed import SIGN
from closebook.sources.versioned import VersionedTable
from closebook.streaming.derived import (
    ACCOUNT_TABLES,
    SEGMENT_COLUMNS,
    DependencyManifest,
    RunningTotals,
)
from closebook.streaming.feed import Feed, StreamJob

_PNL_COLUMNS = ("closed_pnl", "open_pnl")
_DELTA_KEYS = (*SEGMENT, "measure", "day")
_DELTAS_SCHEMA = f"{SEGMENT_COLUMNS}, measure STRING, day BIGINT, amount {MONEY}, states BIGINT, valued BIGINT"
_METRICS_SCHEMA = ", ".join(
    ["report_date DATE", *(f"{name} DOUBLE" for name in broker.PNL_METRICS)]
)
# Clamp epoch seconds to a few thousand years in either direction to avoid date overflow.
_UNBOUNDED_SENTINEL = 10**11


class DailyCycle(StreamJob):
    """Maintains each ticket's version history and the day-over-day deltas of segment totals.

    A version contributes to a measure over a range of days: it is added on the first day and
    subtracted after the last. A late change therefore corrects all affected dates with a few
    deltas, and a new date does not require re-aggregating the history.
    """

    def __init__(
        self,
        book: Book,
        first_date: date | None = None,
        last_date: date | None = None,
        store: str | None = None,
        zone: str = "UTC",
        day_start: int = TRADING_DAY_START,
    ):
        super().__init__(book, store, "stream_daily_cycle")
        self.first_date = self._first_date(first_date, last_date or today(zone))
        self.last_date = last_date
        self.zone, self.day_start = zone, day_start
        self.versions = VersionHistory(book, self.folder, without=DEALING_DETAILS)
        self.steps = RunningTotals(
            self.versions.table, f"{self.folder}/steps", _DELTAS_SCHEMA, _DELTA_KEYS
        )
        self.history = HistoryTable(self.spark, self.folder, SEGMENT_HISTORY)
        self.history.create_if_absent()
        self.history.take_over(lambda: book.segment_history)
        self.figures = VersionedTable(
            self.spark, f"{self.folder}/figures", _METRICS_SCHEMA
        )
        self._basis = DependencyManifest(self.spark, f"{self.figures.location}/_basis")

    def apply(self, batch: DataFrame) -> None:
        self.versions.add(batch)

    def publish(self, book: Book) -> None:
        last_date = max(self.last_date or today(self.zone), self.first_date)
        day_offsets = range((last_date - self.first_date).days + 1)
        dates = [self.first_date + timedelta(days=offset) for offset in day_offsets]
        delta_deps = (self.zone, self.day_start, book.fingerprint(*ACCOUNT_TABLES))

        def write_daily_outputs() -> None:
            deltas = self.steps.catch_up(lambda df: self._steps(df, book), *delta_deps)
            totals = _totals_by_date(deltas, dates)
            snapshots = totals.filter("states > 0").select(
                DATE,
                *SEGMENT,
                *(F.round(F.round(name, 2)).alias(name) for name in _PNL_COLUMNS),
            )
            self.history.replace(cast_decimals_to_double(snapshots), dates)
            self.figures.replace(self._figures(totals, dates, book))

        output_deps = (
            self.versions.table.version,
            book.fingerprint("live_rates"),
            dates[0],
            last_date,
        )
        self._basis.renew(write_daily_outputs, *output_deps, *delta_deps)

    def result(self) -> DataFrame:
        snapshots_by_date = self.history.read().groupBy(col(DATE).alias("report_date"))
        control_totals = snapshots_by_date.agg(
            count("*").alias("snapshot_rows"),
            exact_sum("closed_pnl").cast("double").alias("snapshot_closed_pnl"),
        )
        return self.figures.read().join(control_totals, "report_date", "left").fillna(0)

    def _figures(self, totals: DataFrame, dates: list[date], book: Book) -> DataFrame:
        date_spine = self.spark.range(1).select(explode(lit(dates)).alias(DATE))
        previous_eod = (
            self.history.read([day - timedelta(days=1) for day in dates])
            .groupBy(date_add(DATE, 1).alias(DATE), *SEGMENT)
            .agg(exact_sum("open_pnl").alias(broker.PREVIOUS_EOD_OPEN))
        )
        components = union_by_name(
            [totals.drop("states", *_PNL_COLUMNS), previous_eod, date_spine]
        )
        return broker.compute_metrics_from_components(
            components, book, [DATE]
        ).withColumnRenamed(DATE, "report_date")

    def _first_day(self, epoch_col: str, time_of_day: int) -> Column:
        """Return the first epoch day whose local `time_of_day` is at or after `epoch_col`."""
        timestamp = timestamp_seconds(
            expr(
                f"greatest(least({epoch_col}, {_UNBOUNDED_SENTINEL}), -{_UNBOUNDED_SENTINEL})"
            )
        )
        local_seconds = unix_seconds(from_utc_timestamp(timestamp, self.zone))
        return ceil((local_seconds - time_of_day) / DAY)

    def _steps(self, signed_rows: DataFrame, book: Book) -> DataFrame:
        def build_interval(
            measure: str, cutoff: int, amount: Column, *end_days: Column
        ) -> Column:
            end_day = array_min(
                array(self._first_day("superseded_time", cutoff), *end_days)
            )
            return struct(
                lit(measure).alias("measure"),
                self._first_day("record_time", cutoff).alias("first"),
                end_day.alias("end"),
                amount.alias("amount"),
            )

        def build_snapshot_interval(measure: str, condition: Column) -> Column:
            amount = when(condition, ledger_pnl()).otherwise(0.0)
            return build_interval(measure, SEGMENT_SNAPSHOT_TIME, amount)

        def build_eod_interval(
            component: str, condition: Column, *end_days: Column
        ) -> Column:
            return when(
                condition,
                build_interval(component, DAY - 1, booked_amount(), *end_days),
            )

        intervals = array(
            build_snapshot_interval("closed_pnl", is_closed()),
            build_snapshot_interval("open_pnl", is_open()),
            build_eod_interval(broker.OPEN_NOW, is_trade() & is_open()),
            build_eod_interval(
                broker.CLOSED_TODAY,
                is_trade(),
                self._first_day("closing_time", self.day_start),
            ),
            build_eod_interval(
                broker.ADJUSTMENTS,
                is_cash() & is_live_adjustment(),
                self._first_day("closing_time", 0),
                self._first_day("record_time", self.day_start),
            ),
        )
        login_deltas = (
            signed_rows.filter(expr(WAS_EVER_EFFECTIVE) & counts_in_equity())
            .select("login", SIGN, inline(intervals))
            .filter("first < end")
            .selectExpr("*", f"stack(2, first, {SIGN}, end, -{SIGN}) AS (day, step)")
            .withColumn("amount", expr("amount * step"))
            .groupBy("login", "measure", "day")
            .agg(
                exact_sum("amount").alias("amount"),
                F.sum("step").alias("states"),
                expr("sum(IF(amount IS NULL, 0, step)) AS valued"),
            )
        )
        sums = (F.sum(name).alias(name) for name in ("amount", "states", "valued"))
        return join_real_accounts(login_deltas, book).groupBy(*_DELTA_KEYS).agg(*sums)


def _totals_by_date(deltas: DataFrame, dates: list[date]) -> DataFrame:
    """Accumulate deltas into a total for each measure per date and segment.

    A measure is null if no amounts contribute to it. `states` counts the versions in the snapshot.
    """
    first_day, last_day = (unix_date(lit(day)) for day in (dates[0], dates[-1]))
    days = sequence(greatest("day", first_day).cast("int"), last_day)

    def sum_for_measure(measure: str, column: str) -> Column:
        return F.sum(when(col("measure") == measure, col(column)))

    amounts = (
        when(
            sum_for_measure(measure, "valued") > 0, sum_for_measure(measure, "amount")
        ).alias(measure)
        for measure in (*_PNL_COLUMNS, *broker.LEDGER_COMPONENTS)
    )
    return (
        deltas.filter(col("day") <= last_day)
        .withColumn("day", explode(days))
        .groupBy(date_from_unix_date("day").alias(DATE), *SEGMENT)
        .agg(sum_for_measure("closed_pnl", "states").alias("states"), *amounts)
    )


def stream_daily_cycle(
    spark: SparkSession,
    source: Source,
    first_date: date | None = None,
    last_date: date | None = None,
    store: str | None = None,
    feed: Feed | None = None,
    zone: str = "UTC",
    day_start: int = TRADING_DAY_START,
) -> DataFrame:
    """Maintain each day's live P&L and nightly segment snapshot (the next day's baseline).

    Dates start at `first_date`, which defaults to a week before the store's first run and must be
    covered by the feed. If `last_date` is omitted, the job tracks the current date in `zone`.
    Today's snapshot is provisional until its cutoff, and a late change updates all affected dates.
    """
    book = Book.of(spark, source)
    return DailyCycle(book, first_date, last_date, store, zone, day_start).run(feed)
