"""Validate money and time expressions against Python's decimal and date types."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st

from closebook.functions.clock import (
    TODAY_VARIABLE,
    to_epoch_seconds,
    ceil_epoch_seconds,
    today,
    utc_date,
    utc_month,
)
from closebook.functions.money import (
    round_to_cents,
    to_decimal,
    exact_sum,
    round_to_money_scale,
)
from tests.books import MIDNIGHT, frame, utc_datetime
from tests.comparison import collect_rows

# Decimals with precision up to 15 and scale up to 8.
amounts = st.builds(
    lambda unscaled, scale: Decimal(unscaled).scaleb(-scale),
    st.integers(1 - 10**15, 10**15 - 1),
    st.integers(0, 8),
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(amounts, min_size=20, max_size=200))
@example(
    [
        Decimal(text)
        for text in ("1.005", "-0.495", "2.5", "99999999999.995", "-0.00000001")
    ]
)
@example(
    [
        Decimal("99999999999999.8"),
        Decimal("10000000000000.3"),
        Decimal("10000000.0000001"),
    ]
)
def test_money_expressions_match_decimal_arithmetic(spark, values):
    df = frame(spark, [(float(value),) for value in values], "amount DOUBLE")

    assert collect_rows(
        df.select(
            to_decimal("amount"),
            round_to_cents("amount"),
            round_to_money_scale("amount"),
        )
    ) == [
        (value, value.quantize(Decimal("0.01"), ROUND_HALF_UP), float(value))
        for value in values
    ]
    assert df.agg(exact_sum("amount")).first()[0] == sum(values)


def test_exact_sum_preserves_precision_when_large_amounts_cancel(spark):
    df = frame(spark, [(1e15,), (0.01,), (None,), (-1e15,)], "amount DOUBLE")
    assert df.agg(exact_sum("amount")).first()[0] == Decimal("0.01")


def test_round_to_money_scale_removes_floating_point_error(spark):
    df = frame(spark, [(0.1 + 0.2 - 0.3,), (0.3 - 0.2 - 0.1,)], "amount DOUBLE")
    assert [
        str(value) for (value,) in df.select(round_to_money_scale("amount")).collect()
    ] == ["0.0", "0.0"]


def test_utc_dates_ignore_session_time_zone(strained):
    df = frame(strained, [(MIDNIGHT,), (MIDNIGHT - 1,), (-1,)], "time BIGINT")
    assert collect_rows(df.select(utc_date("time"), utc_month("time"))) == [
        (date(2024, 1, 30), date(2024, 1, 1)),
        (date(2024, 1, 29), date(2024, 1, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
    ]


def test_ceil_epoch_seconds_rounds_fractional_seconds_up(spark):
    df = frame(
        spark,
        [(utc_datetime(seconds),) for seconds in (7, 7.000001, -0.5)],
        "at TIMESTAMP",
    )
    assert collect_rows(df.select(ceil_epoch_seconds("at"))) == [(7,), (8,), (0,)]


def test_to_epoch_seconds_handles_daylight_saving_time():
    winter = date(2024, 1, 30)
    summer = date(2024, 7, 30)
    assert to_epoch_seconds(winter, 7200, "Asia/Nicosia") == to_epoch_seconds(winter)
    assert (
        to_epoch_seconds(summer, 7200, "Asia/Nicosia")
        == to_epoch_seconds(summer) - 3600
    )


def test_today_uses_current_date_in_time_zone_unless_overridden(monkeypatch):
    assert str(today("Asia/Tokyo")) == "2024-01-30"
    monkeypatch.delenv(TODAY_VARIABLE)
    assert today("Etc/GMT+12") < today("Etc/GMT-14")
    assert today().year > 2024
