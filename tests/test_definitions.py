"""Tests that each report matches its SQL definition on generated, edge-case and empty books."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from closebook.catalog import REPORTS
from closebook.definitions import defined_names, definition
from tests.awkward_book import write_edge_case_book
from tests.books import ONE_EURO_ACCOUNT, write_book
from tests.comparison import assert_same_table, physical_plan, run_sql

BOOKS = ("generated", "awkward", "empty")
SLOW_OR_UNBOUNDED_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    empty_tables = dict.fromkeys(ONE_EURO_ACCOUNT, [])
    return {
        "generated": str(data_dir / "sf0.001"),
        "awkward": write_edge_case_book(tmp_path_factory.mktemp("awkward")),
        "empty": write_book(tmp_path_factory.mktemp("empty"), **empty_tables),
    }


@pytest.fixture(scope="module")
def runs(request, spark, strained, folders):
    """Run the selected reports concurrently, since a single report leaves most cores idle."""

    def run_report(name: str, book: str):
        template_session = strained if book == "awkward" else spark
        session = spark.newSession()
        for key, value in (
            template_session.conf.getAll.items() - session.conf.getAll.items()
        ):
            session.conf.set(key, value)
        result_df = REPORTS[name](session, folders[book])
        return result_df.toArrow(), physical_plan(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        futures: dict[tuple[str, str], Future] = {
            (case["name"], case["book"]): pool.submit(run_report, **case)
            for case in cases
        }
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("book", BOOKS)
def test_report_matches_sql_definition(runs, folders, name, book):
    result, plan = runs[name, book].result()

    assert not [
        operator for operator in SLOW_OR_UNBOUNDED_OPERATORS if operator in plan
    ]
    if book == "awkward":
        assert result.num_rows, "the book gives this report nothing to do"
    if name in defined_names():
        assert_same_table(result, run_sql(definition(name), folders[book]))
