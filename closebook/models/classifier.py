"""Shared training code for binary classifiers of account behaviour in the 60 days after a cutoff."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, explode, lit

HORIZON_DAYS = 60
# Training cutoffs, in days from the scoring cutoff. All their label windows end by that cutoff.
TRAINING_CUTOFF_OFFSETS = (-60, -90, -120)

# Floating-point sums across partitions vary slightly between runs. Rounding fitted parameters to
# this many decimal places keeps the output deterministic.
FIT_DECIMAL_PLACES = 6
RIDGE_PENALTY = 0.01


def explode_cutoff_offsets() -> Column:
    """Explode each row into one per cutoff offset: 0 for scoring, plus each training offset."""
    return explode(lit([0, *TRAINING_CUTOFF_OFFSETS]))


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its probability as an expression over `feature_cols`.

    If either class is missing from the training data, return the Laplace-smoothed positive rate.
    """
    total, positives = train_df.agg(count("*"), count_if(label_col)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))

    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-5).fit(
        vectors.select("features", col(label_col).cast("double").alias("label"))
    )
    log_odds = lit(round(model.intercept, FIT_DECIMAL_PLACES))
    for name, weight in zip(feature_cols, model.coefficients.toArray(), strict=True):
        log_odds += col(name) * round(float(weight), FIT_DECIMAL_PLACES)
    return 1 / (1 + exp(-log_odds))
