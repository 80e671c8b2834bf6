"""SQL views that reflect changes to their underlying tables."""

from pyspark.sql import SparkSession


def parquet_table_identifier(location: str) -> str:
    """Return the SQL identifier for a Parquet file or directory."""
    return f"parquet.`{location.replace('`', '``')}`"


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a session-scoped temporary view.

    Spark re-resolves a SQL view on every read, so it picks up newly written files.
    A view created from a DataFrame would keep its original file listing.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
