"""The main reports as SQL views, for dashboards and analysts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.clock import today
from closebook.operators.rows import union_by_name
from closebook.plans.pnl import snapshots
from closebook.plans.pnl.broker import (
    compute_broker_metrics,
    live_component,
    sum_components,
)
from closebook.plans.pnl.periods import build_period_rows, with_comparisons
from closebook.plans.pnl.statement import (
    STATEMENT_VIEW,
    pre_aggregate_postings,
    extract_postings,
    publish_statement,
    standings,
)
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize

# Maps each published view to the column summed for its control total.
CONTROL_COLUMNS = {
    "nightly_segment_pnl": "closed_pnl",
    "nightly_symbol_pnl": "closed_pnl",
    "nightly_unrealised_pnl": "unrealised_pnl",
    "nightly_account_pnl": "equity",
    STATEMENT_VIEW: "equity",
    "live_account_pnl": "pnl_change",
    "live_broker_pnl": "live_pnl_eur",
}


def publish_reports(book: Book, as_of: date) -> None:
    """Create or replace the temporary views for a report date.

    The six dated reports share one materialized aggregate of the current ledger, so they stay
    mutually consistent until republished. The statement view reflects later ledger changes.
    """
    publish_statement(book)
    labelled = extract_postings(book.trades).withColumn(
        "component", live_component(as_of)
    )
    postings = materialize(pre_aggregate_postings(labelled, "component"))
    live_postings = postings.filter("component IS NOT NULL")
    views = {
        "nightly_segment_pnl": snapshots.segment_snapshot(postings, book, as_of),
        "nightly_symbol_pnl": snapshots.symbol_snapshot(postings, book, as_of),
        "nightly_unrealised_pnl": snapshots.unrealised_snapshot(postings, book, as_of),
        "nightly_account_pnl": snapshots.account_snapshot(postings, book, as_of),
        "live_account_pnl": build_period_rows(
            with_comparisons(standings(book, postings), book, as_of)
        ),
        "live_broker_pnl": compute_broker_metrics(
            sum_components(live_postings, book), book, as_of
        ),
    }
    for name, report in views.items():
        report.createOrReplaceTempView(name)


def reports_by_name(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Publish the main reports as SQL views and list each one's row count and control total."""
    as_of = as_of or today()
    publish_reports(Book.of(spark, source), as_of)
    return union_by_name(
        spark.sql(
            "SELECT :name AS report_name, count(*) AS row_count,"
            " sum(IDENTIFIER(:control)) AS control_total FROM IDENTIFIER(:name)",
            args={"name": name, "control": control_col},
        )
        for name, control_col in CONTROL_COLUMNS.items()
    )
