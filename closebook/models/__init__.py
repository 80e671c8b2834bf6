"""Prediction and scoring models trained on ledger data."""

from closebook.models.anomalies import cash_anomaly_scores
from closebook.models.churn import account_churn_model
from closebook.models.forecast import symbol_activity_forecast
from closebook.models.styles import trader_style_clusters
from closebook.models.winners import winning_client_model

__all__ = [
    "account_churn_model",
    "cash_anomaly_scores",
    "symbol_activity_forecast",
    "trader_style_clusters",
    "winning_client_model",
]
