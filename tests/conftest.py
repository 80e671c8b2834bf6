"""Sessions and data that the tests share."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebook import get_session
from closebook.functions.clock import TODAY_VARIABLE
from closebook.operators.hot_keys import MIN_SLICE_ROWS_SETTING
from tests.books import TODAY, write_book

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session", autouse=True)
def fixed_day():
    """All books in the tests were taken on the same day."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(TODAY_VARIABLE, str(TODAY))
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session that treats tiny tables as huge: hot keys are split and accounts not broadcast.

    Its time zone and ANSI mode differ from the usual ones too, since neither may matter.
    """
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the generated books sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the generated books", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def on_book(spark, tmp_path):
    """Runs a report on a new book of the given tables, whose logins 1 to 3 are EUR accounts."""

    def run(report, **tables: list):
        accounts = {
            "users": [(login, "CY-eur", 0) for login in (1, 2, 3)],
            "account_mappings": [(login, "EUR", None) for login in (1, 2, 3)],
        }
        return report(
            spark, write_book(tmp_path / report.__name__, **accounts | tables)
        )

    return run
