"""Data clustering for partitioned writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from closebook.operators.joins import estimated_bytes

MAX_FILES_PER_TASK = 4


def cluster_for_write(
    df: DataFrame, partition_col: str, min_rows: int
) -> DataFrame | None:
    """Cluster `df` so that a write partitioned by `partition_col` produces few, large files.

    Return None if partitioning is not worthwhile: a single value, or fewer than `min_rows` per
    value. A table written in time order is usually well clustered already: each task writes few
    files, or the files average at least `min_rows` rows. Checking this scans only the partition
    column, which is far cheaper than a full shuffle.
    """
    if estimated_bytes(df) < min_rows:
        return None
    file_groups = df.select(spark_partition_id().alias("task"), partition_col).groupBy(
        "task", partition_col
    )
    num_rows, num_partitions, num_files, num_tasks = (
        file_groups.count()
        .agg(
            F.sum("count"),
            count_distinct(partition_col),
            count("*"),
            count_distinct("task"),
        )
        .first()
    )
    if num_partitions < 2 or num_rows < num_partitions * min_rows:
        return None
    is_clustered = (
        num_files <= num_tasks * MAX_FILES_PER_TASK or num_rows >= num_files * min_rows
    )
    return df if is_clustered else df.hint("rebalance", partition_col)
