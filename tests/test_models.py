"""Evaluate the models on post-cutoff holdout data and check for data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, isnull

from closebook import Book, models
from closebook.definitions import definition
from closebook.functions.clock import to_epoch_seconds
from closebook.models.classifier import HORIZON_DAYS
from tests.awkward_book import write_edge_case_book
from tests.books import DAY, MIDNIGHT, cash, days_ago, trade, write_book
from tests.comparison import assert_rows, run_sql

CUTOFF = to_epoch_seconds(days_ago(HORIZON_DAYS))
HORIZON = 60 * DAY
FORECAST_START = MIDNIGHT - 14 * DAY


@pytest.fixture(scope="module")
def generated(spark, data_dir) -> Book:
    return Book.of(spark, data_dir / "sf0.1")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_book(tmp_path_factory.mktemp("awkward"))


def filter_ledger(book: Book, condition: str) -> Book:
    """Return the book with its ledger filtered and repartitioned to change the row order."""
    return book.with_tables(
        trades=book.trades.where(condition).repartition(5, "profit")
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    ranks = scores.rank()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~is_positive).sum()


def test_churn_model_meets_auc_threshold_without_leakage(spark, generated):
    scored_df = models.account_churn_model(spark, generated)
    past_only_df = models.account_churn_model(
        spark, filter_ledger(generated, f"opening_time < {CUTOFF}")
    )

    pdf = scored_df.toArrow().to_pandas()
    assert area_under_curve(pdf.churned, pdf.churn_score) >= 0.72
    assert_rows(past_only_df.drop("churned"), scored_df.drop("churned"))


def test_churn_model_scores_and_labels_every_active_account(spark, awkward):
    scored_df = models.account_churn_model(spark, awkward).where(
        "churn_score BETWEEN 0 AND 1"
    )
    expected_sql = f"""
        SELECT login, NOT bool_or(opening_time - {CUTOFF} BETWEEN 0 AND {HORIZON - 1})
        FROM trades WHERE cmd IN (0, 1) GROUP BY login
        HAVING bool_or({CUTOFF} - opening_time BETWEEN 1 AND {HORIZON})"""
    assert_rows(scored_df.drop("churn_score"), run_sql(expected_sql, awkward))


def test_winning_client_model_meets_auc_threshold_without_leakage(spark, generated):
    scored_df = models.winning_client_model(spark, generated)
    past_only_df = models.winning_client_model(
        spark, filter_ledger(generated, f"closing_time < {CUTOFF}")
    )

    pdf = scored_df.toArrow().to_pandas().dropna()
    assert area_under_curve(pdf.won, pdf.win_score) >= 0.62
    assert_rows(past_only_df.drop("won"), scored_df.drop("won"))


def test_winning_client_model_scores_and_labels_accounts_with_enough_trades(
    spark, awkward
):
    scored_df = models.winning_client_model(spark, awkward).where(
        "win_score BETWEEN 0 AND 1"
    )
    expected_sql = f"""
        SELECT login, count(*) FILTER (closing_time < {CUTOFF}) AS past_trades,
               sum(net) FILTER (closing_time - {CUTOFF} BETWEEN 0 AND {HORIZON - 1}) > 0
        FROM ({definition("valued_ledger")})
        WHERE cmd IN (0, 1) AND closing_time > 0 AND net IS NOT NULL
        GROUP BY login HAVING past_trades >= 10"""
    assert_rows(scored_df.drop("win_score"), run_sql(expected_sql, awkward))


def test_style_clusters_are_compact_and_deterministic(spark, generated):
    clustered_df = models.trader_style_clusters(spark, generated)

    pdf = clustered_df.toArrow().to_pandas()
    features = pdf[["log_hold", "log_volume"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.cluster_id).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == pdf.cluster_id) >= 0.97
    assert distances[pdf.index, pdf.cluster_id].sum() <= 0.4 * (scaled**2).sum().sum()
    assert_rows(
        models.trader_style_clusters(spark, filter_ledger(generated, "true")),
        clustered_df,
    )


def test_style_features_are_mean_logarithms(spark, awkward):
    expected_sql = """
        SELECT login, avg(ln(closing_time - opening_time)), avg(ln(volume))
        FROM trades
        WHERE cmd IN (0, 1) AND volume > 0 AND closing_time > opening_time AND opening_time > 0
        GROUP BY login HAVING count(*) >= 5"""
    clustered_df = models.trader_style_clusters(spark, awkward)
    assert_rows(clustered_df.drop("cluster_id"), run_sql(expected_sql, awkward))


def test_identical_traders_are_assigned_to_same_cluster(spark, tmp_path):
    book = write_book(tmp_path, trades=[trade(n, login=n % 3) for n in range(20)])
    assert_rows(
        models.trader_style_clusters(spark, book).select("cluster_id"), [(0,)] * 3
    )


def test_forecast_outperforms_mean_baseline_without_leakage(spark, generated):
    forecast_df = models.symbol_activity_forecast(spark, generated)
    training_book = filter_ledger(generated, f"opening_time < {FORECAST_START}")
    past_only_df = models.symbol_activity_forecast(spark, training_book)

    forecast_error, baseline_error = forecast_df.selectExpr(
        "sum(abs(forecast_trades - actual_trades))",
        "sum(abs(baseline_trades - actual_trades))",
    ).first()
    assert forecast_error <= 0.9 * baseline_error
    assert_rows(past_only_df.drop("actual_trades"), forecast_df.drop("actual_trades"))


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    times = [
        FORECAST_START + week * 7 * DAY for week in range(-10, 1) for _ in range(7)
    ]
    rows = [trade(n, opening_time=time) for n, time in enumerate(times)]
    rows += [
        trade(-1, symbol="NEW"),
        trade(-2, symbol=None),
        trade(-3, opening_time=None),
    ]

    forecast_df = models.symbol_activity_forecast(
        spark, write_book(tmp_path, trades=rows)
    )

    assert_rows(
        forecast_df,
        [
            ("AAA", days_ago(14 - n), 7 * (n == 0), 1.0, 7.0 * (n % 7 == 0))
            for n in range(14)
        ],
    )


def test_injected_cash_anomalies_score_highest_with_expected_reasons(spark, tmp_path):
    rng = random.Random(0)
    normal = [(login, rng.uniform(200, 900), "wire") for login in range(100)]
    anomalies = [
        (1, 9000.0, "balance fixed"),
        (2, -50000.0, None),
        (3, 7000.0, "balance from bonus"),
    ]
    rows = [
        cash(n, amount, text, login=login)
        for n, (login, amount, text) in enumerate(normal + anomalies)
    ]
    # Large deposits are normal for accounts with high trading activity.
    for login in range(100, 110):
        rows += [trade(login * 1000 + n, login=login) for n in range(1, 200)]
        rows += [cash(login * 1000, 1e6, login=login)]
    book = write_book(
        tmp_path,
        trades=[*rows, cash(-1, 1e9, login=110), cash(-2, None)],
        users=[(login, "CY-eur", 0) for login in range(110)] + [(110, "CY-chf", 0)],
        account_groups=[("CY-eur", "EUR"), ("CY-chf", "CHF")],
    )

    scored_df = models.cash_anomaly_scores(spark, book)

    assert_rows(
        scored_df.where("anomaly_score > 3").select("login", "main_reason"),
        [(1, "fixes_eur"), (2, "withdrawals_eur"), (3, "bonuses_eur")],
    )
    assert_rows(scored_df.where(isnull("anomaly_score")).select("login"), [(110,)])


def test_accounts_with_no_peers_or_unusual_cash_flow_ratio_score_highest(
    spark, tmp_path
):
    rng = random.Random(0)
    deposits = {login: 10 ** rng.uniform(2.5, 4.5) for login in range(200)}
    flows = [(login, amount, None) for login, amount in deposits.items()]
    flows += [
        (login, -amount * rng.uniform(0.1, 0.3), None)
        for login, amount in deposits.items()
    ]
    flows += [(200, 1e9, "balance fixed"), (201, 500.0, None), (201, -2500.0, None)]
    rows = [
        cash(-n, amount, text, login=login)
        for n, (login, amount, text) in enumerate(flows)
    ]
    trade_counts = {login: login % 9 for login in range(202)} | {200: 300}
    for login, count in trade_counts.items():
        rows += [trade(login * 1000 + n + 1, login=login) for n in range(count)]
    book = write_book(
        tmp_path, trades=rows, users=[(login, "CY-eur", 0) for login in trade_counts]
    )

    top_df = (
        models.cash_anomaly_scores(spark, book).orderBy(desc("anomaly_score")).limit(2)
    )

    expected = [(200, "fixes_eur"), (201, "withdrawals_share")]
    assert_rows(top_df.select("login", "main_reason"), expected)
