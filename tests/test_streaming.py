"""Tests for streaming jobs, covering restarts and late or duplicate data."""

import itertools
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from closebook import Book, jobs, streaming
from closebook.functions.clock import TODAY_VARIABLE
from closebook.plans import pnl
from closebook.sources.schemas import TRADE_CHANGES, SchemaError
from closebook.streaming.alerts import LossAlerts
from closebook.streaming.archive import ChangeArchive
from closebook.streaming.broker import LiveBrokerPnl
from closebook.streaming.feed import REPLAY_BATCHES, Feed
from tests.awkward_book import generate_edge_case_tables
from tests.books import (
    DAY,
    DAY_START,
    TODAY,
    add_file,
    cash,
    change,
    days_ago,
    frame,
    trade,
    write_book,
)
from tests.comparison import assert_rows, collect_rows


class StreamJobHarness:
    """Feeds a streaming job one input file at a time, restarting the job for each file."""

    def __init__(self, spark, base_dir, job_fn, **tables):
        book = write_book(base_dir / "book", **tables)
        self.inbox = base_dir / "inbox"
        self.store = str(base_dir / "store")
        self.book = Book.of(spark, book)
        self.run = lambda **options: job_fn(
            spark,
            book,
            store=self.store,
            feed=Feed(str(self.inbox), files_per_batch=1),
            **options,
        )

    def deliver(self, *rows: dict, **options) -> list[tuple]:
        add_file(self.inbox, "trade_changes", list(rows))
        return sorted(collect_rows(self.run(**options)))


def test_broker_pnl_tracks_trade_lifecycle_and_day_rollover(spark, tmp_path):
    open_trade = trade(1, 10.0, closing_time=0)
    job = StreamJobHarness(
        spark, tmp_path, streaming.stream_live_broker_pnl, trades=[open_trade]
    )

    assert job.deliver(change(trade(1, 30.0), 3)) == [(30.0, 0.0, 0.0, 0.0, -30.0)]
    assert job.deliver(
        change(open_trade, 2), change(open_trade, 4, is_deleted=True)
    ) == [(0.0,) * 5]
    reinserted = change(trade(1, 7.0), 5)
    next_day_change = change(trade(2, 5.0, closing_time=DAY_START + DAY + 1), 1)
    assert job.deliver(reinserted, next_day_change, as_of=days_ago(-1)) == [
        (5.0, 0.0, 0.0, 0.0, -5.0)
    ]


def test_replay_publishes_after_each_micro_batch(spark, data_dir, tmp_path):
    job = LiveBrokerPnl(Book.of(spark, data_dir / "sf0.001"), TODAY, str(tmp_path))
    job.run()
    assert job.figures.version + 1 >= REPLAY_BATCHES


def test_multi_file_recorded_feed_is_staged_only_once(spark, tmp_path):
    book = write_book(tmp_path / "book")
    store = tmp_path / "store"
    for version in range(1, 6):
        row = change(trade(1, float(version)), version)
        add_file(tmp_path / "book" / "trade_changes.parquet", "trade_changes", [row])

    streaming.stream_live_broker_pnl(spark, book, store=str(store))
    first_run_files = set(store.rglob("*.parquet"))
    pnl_df = streaming.stream_live_broker_pnl(spark, book, store=str(store))

    assert_rows(pnl_df.select("closed_today_pnl"), [(5.0,)])
    assert set(store.rglob("*.parquet")) == first_run_files


def test_feed_ingests_file_with_month_old_modification_time(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, streaming.stream_change_archive)
    job.deliver(change(trade(1, 5.0), 1))
    add_file(job.inbox, "trade_changes", [change(trade(2, 7.0), 1)])
    os.utime(job.inbox / "part-1.parquet", (0, time.time() - 30 * DAY))
    assert_rows(job.run(), [(TODAY, 2, 2, 0, 12.0)])


@pytest.mark.parametrize(
    ("stream", "report"),
    [
        (streaming.stream_live_broker_pnl, pnl.live_broker_pnl),
    ],
)
def test_restart_uses_current_accounts_and_rates(spark, tmp_path, stream, report):
    rows = [
        trade(login, 20.0 * login, login=login, closing_time=0) for login in (1, 2, 3)
    ]
    tables = {
        "trades": rows,
        "users": [(1, "CY-usd", 0), (2, "CY-usd", 0)],
        "account_groups": [("CY-usd", "USD"), ("test", "USD")],
        "account_mappings": [(login, "USD", None) for login in (1, 2, 3)],
        "live_rates": [("USD", 1.0)],
    }
    job = StreamJobHarness(spark, tmp_path, stream, **tables)
    job.deliver(change(rows[1], 2))

    updated_tables = {
        "users": [(1, "test", 0), (2, "CY-usd", 0), (3, "CY-usd", 0)],
        "live_rates": [("USD", 2.0)],
    }
    updated_book = write_book(
        tmp_path / "current", **tables | updated_tables | {"trades": rows[1:]}
    )
    for name in updated_tables:
        shutil.copy(
            f"{updated_book}/{name}.parquet/part-0.parquet",
            tmp_path / f"book/{name}.parquet",
        )

    assert_rows(job.run(), report(spark, updated_book))
    assert_rows(
        report(spark, updated_book), job.deliver(change(rows[0], 2, is_deleted=True))
    )


def test_polling_job_rolls_over_to_next_day_when_feed_is_idle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("closebook.streaming.feed.REFRESH_SECONDS", 0.2)
    add_file(tmp_path / "inbox", "trade_changes", [change(trade(1, 5.0), 1)])
    job = LiveBrokerPnl(Book.of(spark, write_book(tmp_path)))

    def wait_for_closed_pnl(expected_pnl: float) -> None:
        deadline = time.monotonic() + 60
        while job.result().first().closed_today_pnl != expected_pnl:
            assert time.monotonic() < deadline

    with ThreadPoolExecutor(1) as pool:
        pool.submit(job.run, Feed(str(tmp_path / "inbox"), interval="1 second"))
        try:
            wait_for_closed_pnl(5.0)
            monkeypatch.setenv(TODAY_VARIABLE, str(days_ago(-1)))
            wait_for_closed_pnl(0.0)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_account_is_excluded_only_while_at_break_even(spark, tmp_path):
    job = StreamJobHarness(
        spark, tmp_path, streaming.stream_live_account_pnl, trades=[trade(1, 5.0)]
    )
    assert job.deliver(change(trade(1, 0.1), 2)) == []
    assert job.deliver(change(trade(2, 0.005), 1)) == [(1, 0.11, 0.11, "LIVE")]


def test_corrected_trade_moves_to_new_hourly_window(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, streaming.stream_hourly_realised_pnl)
    corrected = trade(1, 6.0, closing_time=DAY_START - 1)
    assert job.deliver(change(trade(1, 5.0, symbol=None), 1)) == [
        (DAY_START, None, 1, 5.0)
    ]
    assert job.deliver(change(corrected, 2)) == [(DAY_START - 3600, "AAA", 1, 6.0)]


def test_past_hourly_windows_reflect_updated_accounts_and_rates(spark, tmp_path):
    rows = [trade(login, 20.0 * login, login=login) for login in (1, 2, 3)]
    tables = {
        "users": [(1, "CY-usd", 0), (2, "CY-usd", 0)],
        "account_groups": [("CY-usd", "USD"), ("test", "USD")],
        "live_rates": [("USD", 1.0)],
    }
    job = StreamJobHarness(
        spark, tmp_path, streaming.stream_hourly_realised_pnl, **tables
    )
    assert job.deliver(*(change(row, 1) for row in rows)) == [
        (DAY_START, "AAA", 2, 60.0)
    ]

    updated_tables = {
        "users": [(1, "test", 0), (2, "CY-usd", 0), (3, "CY-usd", 0)],
        "live_rates": [("USD", 2.0)],
    }
    updated_book = write_book(tmp_path / "current", **updated_tables)
    for name in updated_tables:
        shutil.copy(
            f"{updated_book}/{name}.parquet/part-0.parquet",
            tmp_path / f"book/{name}.parquet",
        )

    assert collect_rows(job.run()) == [(DAY_START, "AAA", 2, 50.0)]
    tombstones = (change(row, 2, is_deleted=True) for row in rows[:2])
    assert job.deliver(*tombstones) == [(DAY_START, "AAA", 1, 30.0)]


def test_restart_with_different_start_date_returns_only_complete_hourly_totals(
    spark, tmp_path
):
    job = StreamJobHarness(spark, tmp_path, streaming.stream_hourly_realised_pnl)
    first, second = (
        trade(ticket, 5.0, closing_time=DAY_START - DAY) for ticket in (1, 2)
    )
    job.deliver(change(first, 1), change(second, 1), since=days_ago(1))
    assert job.deliver(change(first, 2, profit=7.0), since=TODAY) == []
    assert collect_rows(job.run(since=days_ago(1))) == [
        (DAY_START - DAY, "AAA", 2, 12.0)
    ]


def test_restart_on_later_day_retains_earlier_hourly_windows(
    spark, tmp_path, monkeypatch
):
    job = StreamJobHarness(spark, tmp_path, streaming.stream_hourly_realised_pnl)
    job.deliver(change(trade(1, 5.0), 1))
    monkeypatch.setenv(TODAY_VARIABLE, str(days_ago(-10)))
    assert collect_rows(job.run()) == [(DAY_START, "AAA", 1, 5.0)]


def test_daily_cycle_backfills_missed_snapshots_after_downtime(
    spark, tmp_path, monkeypatch
):
    job = StreamJobHarness(spark, tmp_path, streaming.stream_daily_cycle)
    job.deliver(change(trade(1, 5.0), 1))
    monkeypatch.setenv(TODAY_VARIABLE, str(days_ago(-10)))
    assert_rows(
        job.run().select("report_date", "snapshot_closed_pnl"),
        [(days_ago(days), 0.0 if days > 0 else 5.0) for days in range(-10, 8)],
    )


def test_late_open_event_merges_two_sessions(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, streaming.stream_trading_sessions)
    event_times = (0, 1800, 3600, 5401)
    first, late, second, after_gap = (
        change(trade(ts, record_time=ts), 1) for ts in event_times
    )
    assert len(job.deliver(first, second, after_gap)) == 3
    assert job.deliver(late, first) == [(1, 0, 3600, 3, 300), (1, 5401, 5401, 1, 100)]


def test_late_valuation_retracts_alert(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, streaming.stream_loss_alerts)
    job.deliver(change(trade(1, -150.0, closing_time=0), 3))
    job.deliver(change(trade(1, -99.995, closing_time=0), 2))

    ((_, notifications_df),) = LossAlerts(job.book, job.store).alerts.revisions_after(1)
    assert_rows(
        notifications_df.select("version", "pnl_eur", "sign"),
        [(3, -150.0, -1), (2, -100.0, 1)],
    )


def test_late_deposits_flag_withdrawal_within_one_day_inclusive(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, streaming.stream_quick_withdrawals)
    deposits = [
        change(cash(10 + i, 10.0**i, record_time=DAY_START - seconds_before), 1)
        for i, seconds_before in enumerate([0, 1, DAY, DAY + 1])
    ]
    assert job.deliver(change(cash(1, -50.0, record_time=DAY_START), 1)) == []
    assert job.deliver(*deposits) == [(1, 1, -50.0, 2, 110.0)]


def test_archive_stores_each_distinct_change_unmodified(spark, tmp_path):
    book = Book.of(spark, write_book(tmp_path, **generate_edge_case_tables(seed=3)))
    archive = ChangeArchive(book)
    archive.run()
    assert_rows(archive.read().drop("record_date"), book.trade_changes.distinct())


def test_running_job_ingests_files_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = LiveBrokerPnl(
        Book.of(spark, write_book(tmp_path, trades=[trade(1, 5.0)])), TODAY
    )
    query = job.start(
        Feed(str(input_dir)).read(spark, "trade_changes"), interval="100 milliseconds"
    )
    try:
        assert_rows(job.result().select("live_pnl_eur"), [(-5.0,)])
        changes_df = frame(spark, [change(trade(2, 2.0), 1)], TRADE_CHANGES)
        changes_df.write.mode("append").parquet(str(input_dir))
        query.processAllAvailable()
        assert_rows(job.result().select("live_pnl_eur"), [(-7.0,)])
    finally:
        query.stop()


def test_rejects_feed_with_mismatched_schema(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, streaming.stream_change_archive)
    add_file(job.inbox, "trades", [trade(1)])
    with pytest.raises(SchemaError, match="is_deleted"):
        job.run()
