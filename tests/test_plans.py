"""Test physical plan properties that affect performance on a large ledger."""

import re

import pytest

from closebook import Book
from closebook.plans import audits, clients, instruments, pnl
from closebook.plans.pnl.periods import build_account_period_report
from tests.books import TODAY
from tests.comparison import physical_plan


@pytest.fixture(scope="module")
def book(spark, data_dir) -> Book:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Book.of(session, data_dir / "sf0.001")


def find_table_scans(df, table: str) -> list[str]:
    return [
        line for line in physical_plan(df).splitlines() if f"/{table}.parquet" in line
    ]


def test_time_and_date_filters_are_pushed_down(book):
    (ledger_scan,) = find_table_scans(pnl.closed_today_pnl(book.spark, book), "trades")
    (history_scan,) = find_table_scans(
        build_account_period_report(book, TODAY), "account_history"
    )
    assert "GreaterThan(closing_time,1706580000)" in ledger_scan
    assert (
        "In(effective_date, [2023-12-31,2024-01-15,2024-01-23,2024-01-29])"
        in history_scan
    )


@pytest.mark.parametrize(
    "report",
    [pnl.top_losing_clients, instruments.symbol_top_clients, audits.audit_sample],
)
def test_top_n_limit_is_applied_before_shuffle(book, report):
    plan = physical_plan(report(book.spark, book))
    assert re.search("WindowGroupLimit .* Partial|TakeOrderedAndProject", plan)


@pytest.mark.parametrize(
    ("report", "reads"),
    [
        (clients.account_trading_stats, 1),
        (audits.inactivity_fee_audit, 1),
        (pnl.reports_by_name, 2),
    ],
)
def test_multi_step_reports_avoid_redundant_ledger_scans(
    strained, data_dir, report, reads
):
    book = Book.of(strained, data_dir / "sf0.001")
    rows_read = strained.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented = book.with_tables(
        trades=book.trades.mapInArrow(count_rows, book.trades.schema)
    )
    report(strained, instrumented).collect()
    assert rows_read.value == reads * book.trades.count()
