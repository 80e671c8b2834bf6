"""Historical exchange rates and FX revaluation of client equity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, unix_seconds

from closebook.functions.clock import lag_by_days, utc_date
from closebook.functions.money import cast_decimals_to_double, exact_sum, to_eur
from closebook.functions.quotes import is_usable_quote, quote
from closebook.operators.asof import asof_join
from closebook.sources.book import Book, Source
from closebook.sources.history import DATE
from closebook.sources.workspace import materialize


def daily_fx_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return open, high, low and close rates per currency and UTC day, from usable quotes."""
    return (
        Book.of(spark, source)
        .rate_ticks.filter(is_usable_quote())
        .groupBy("currency", utc_date(unix_seconds("quoted_at")).alias("rate_date"))
        .agg(
            F.min(quote())["fx_to_eur"].alias("open_rate"),
            F.max("fx_to_eur").alias("high_rate"),
            F.min("fx_to_eur").alias("low_rate"),
            F.max(quote())["fx_to_eur"].alias("close_rate"),
        )
    )


def equity_revaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Revalue client equity per snapshot date and currency at that day's closing rate.

    The FX effect is the change in the EUR value of the previous day's equity. The period reports
    hide it because they convert both endpoints at today's rate. It is null if the previous day's
    snapshot is missing. Duplicate statements are deduplicated by keeping the highest equity
    together with its currency.
    """
    book = Book.of(spark, source)
    equity = (
        book.account_history.filter(isnotnull("currency"))
        .groupBy(DATE, "login")
        .agg(F.max(struct("equity", "currency")).alias("greater"))
        .select(DATE, "greater.*")
        .groupBy(DATE, "currency")
        .agg(exact_sum("equity").alias("equity"))
    )
    closing_rates = daily_fx_rates(spark, book).selectExpr(
        "currency", f"rate_date AS {DATE}", "close_rate"
    )
    daily_equity = (
        asof_join(materialize(equity), materialize(closing_rates), ["currency"], DATE)
        .selectExpr(DATE, "currency", "equity", "latest.close_rate AS fx_to_eur")
        .withColumn("equity_eur", to_eur("equity"))
        .withColumn("equity_before", lag_by_days("equity", 1, ["currency"], DATE))
    )
    fx_effect = to_eur("equity_before") - lag_by_days(
        "equity_eur", 1, ["currency"], DATE
    )
    return cast_decimals_to_double(
        daily_equity.withColumn("fx_effect_eur", fx_effect).drop("equity_before")
    )
