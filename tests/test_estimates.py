"""Validate approximate aggregations and samples against exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from closebook import Book
from closebook.definitions import definition
from closebook.plans import audits, clients, instruments
from tests.awkward_book import write_edge_case_book
from tests.books import MIDNIGHT, trade, write_book
from tests.comparison import assert_rows, collect_rows, run_sql


@pytest.fixture(scope="module", params=["generated", "awkward"])
def book(request, data_dir, tmp_path_factory) -> str:
    if request.param == "generated":
        return str(data_dir / "sf0.1")
    return write_edge_case_book(tmp_path_factory.mktemp("awkward"))


def select(
    columns: str, where: str, book: str, source: str = "valued_ledger"
) -> list[tuple]:
    return collect_rows(
        run_sql(f"SELECT {columns} FROM ({definition(source)}) WHERE {where}", book)
    )


def test_approx_active_traders_is_close_to_exact_distinct_counts(spark, book):
    logins = defaultdict(list)
    opened_filter = "cmd IN (0, 1) AND symbol IS NOT NULL AND opening_time > 0"
    for symbol, day, login in select(
        "symbol, opening_date, login", opened_filter, book
    ):
        logins[symbol, day].append(login)

    rows = collect_rows(instruments.approx_active_traders(spark, book))

    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in logins.items()
    )
    for symbol, day, _, *estimates in rows:
        for days, estimate in zip((1, 7, 30), estimates, strict=True):
            daily_logins = (
                logins.get((symbol, day - timedelta(lag)), ()) for lag in range(days)
            )
            exact = len(set().union(*daily_logins))
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_quantiles_are_within_rank_error(spark, book):
    pnl_by_symbol = defaultdict(list)
    closed_filter = "cmd IN (0, 1) AND closing_time > 0 AND symbol IS NOT NULL AND net_eur IS NOT NULL"
    for symbol, net_eur in sorted(
        select("symbol, net_eur", closed_filter, book, "real_ledger")
    ):
        pnl_by_symbol[symbol].append(net_eur)

    rows = collect_rows(instruments.approx_trade_quantiles(spark, book))

    assert sorted(row[:2] for row in rows) == [
        (k, len(v)) for k, v in pnl_by_symbol.items()
    ]
    for symbol, count, *estimates in rows:
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            low = max(math.floor((quantile - 0.002) * count), 1)
            high = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert (
                pnl_by_symbol[symbol][low - 1] - 1e-6
                <= estimate
                <= pnl_by_symbol[symbol][high - 1] + 1e-6
            )


def check_busiest_accounts(spark, book):
    pairs = select(
        "date_trunc('month', opening_date)::DATE, login", "opening_time > 0", book
    )
    counts = Counter(pairs)
    monthly_totals = Counter(month for month, _ in pairs)

    rows = collect_rows(clients.approx_busiest_accounts(spark, book))

    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.005 * monthly_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in rows}
    for month, login, estimate, month_rows in rows:
        assert month_rows == monthly_totals[month]
        assert counts[month, login] >= 0.004 * month_rows
        assert abs(estimate - counts[month, login]) <= 0.001 * month_rows


def test_approx_busiest_accounts_finds_heavy_hitters(spark, book):
    check_busiest_accounts(spark, book)


def test_approx_busiest_accounts_handles_cardinality_above_sketch_capacity(
    spark, tmp_path
):
    logins = [*[1] * 500, *range(100, 99_211), *[2] * 389]
    rows = [
        trade(n, login=login, opening_time=MIDNIGHT) for n, login in enumerate(logins)
    ]
    check_busiest_accounts(spark, write_book(tmp_path, trades=rows))


def test_audit_sample_covers_all_strata_without_bias(spark, book):
    strata = defaultdict(list)
    closed_filter = "cmd IN (0, 1, 6, 7) AND closing_time > 0"
    for month, cmd, *row in sorted(
        select("closing_month, cmd, ticket, login", closed_filter, book)
    ):
        strata[month, cmd].append(row)

    rows = collect_rows(audits.audit_sample(spark, book))

    assert sorted((*row[:3], row[5]) for row in rows) == [
        (*stratum, index + 1, len(members))
        for stratum, members in strata.items()
        for index in range(min(25, len(members)))
    ]
    assert len({row[3] for row in rows}) == len(rows)
    relative_ranks = [
        (strata[row[:2]].index(list(row[3:5])) + 0.5) / row[5] for row in rows
    ]
    assert abs(sum(relative_ranks) / len(rows) - 0.5) <= 1.2 / math.sqrt(len(rows))


def test_audit_sample_depends_on_seed_but_not_row_order(spark, book):
    original = Book.of(spark, book)
    shuffled = original.with_tables(trades=original.trades.repartition(5, "profit"))
    sample_df = audits.audit_sample(spark, original)
    assert_rows(audits.audit_sample(spark, shuffled), sample_df)
    assert (
        not audits.audit_sample(spark, original, seed=1).exceptAll(sample_df).isEmpty()
    )
