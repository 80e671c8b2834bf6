"""Trading style segmentation: k-means clustering of accounts by holding time and volume."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
)

from closebook.functions.ledger import is_trade
from closebook.models.classifier import FIT_DECIMAL_PLACES
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize_and_measure

MIN_TRADES = 5
FEATURES = ("log_hold", "log_volume")
SEEDS = (1, 2, 3)
ACCOUNTS_PER_TASK = 50_000


def trader_style_clusters(
    spark: SparkSession, source: Source, num_clusters: int = 4
) -> DataFrame:
    """Cluster accounts by mean log holding time and mean log volume.

    Clusters are numbered from the shortest holding time to the longest.
    """
    accounts, metrics = materialize_and_measure(
        Book.of(spark, source)
        .trades.filter(is_trade())
        .filter("volume > 0 AND opening_time > 0 AND closing_time > opening_time")
        .groupBy("login")
        .agg(
            count("*").alias("trade_count"),
            avg(log(col("closing_time") - col("opening_time"))).alias("log_hold"),
            avg(log("volume")).alias("log_volume"),
        )
        .filter(col("trade_count") >= MIN_TRADES),
        count=count("*"),
        **{name: array(avg(name), stddev_pop(name)) for name in FEATURES},
    )
    cluster_id = lit(0)
    if metrics["count"]:
        z_scores = {name: _z_score(name, *metrics[name]) for name in FEATURES}
        centroids = _fit_centroids(
            accounts.withColumns(z_scores), metrics["count"], num_clusters
        )
        cluster_id = _nearest_centroid(list(z_scores.values()), centroids)
    return accounts.select("login", *FEATURES, cluster_id.alias("cluster_id"))


def _z_score(col_name: str, mean: float, stddev: float) -> Column:
    """Return the feature's z-score, or 0 if the feature is constant."""
    mean = round(mean, FIT_DECIMAL_PLACES)
    stddev = round(stddev, FIT_DECIMAL_PLACES)
    return (
        F.round((col(col_name) - mean) / stddev, FIT_DECIMAL_PLACES)
        if stddev
        else lit(0.0)
    )


def _fit_centroids(
    df: DataFrame, num_rows: int, num_clusters: int
) -> list[list[float]]:
    """Fit k-means with several seeds and return the lowest-cost model's centroids, sorted."""
    # Initialization depends on partitioning and row order, so make both deterministic.
    num_partitions = math.ceil(num_rows / ACCOUNTS_PER_TASK)
    partitioned = df.repartition(num_partitions, "login").sortWithinPartitions("login")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    vectors = assembler.transform(partitioned).select("features").persist()
    try:
        models = [
            KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.003).fit(vectors)
            for seed in SEEDS
        ]
    finally:
        vectors.unpersist()
    best = min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / num_rows, FIT_DECIMAL_PLACES
        ),
    )
    return sorted(
        centroid.round(FIT_DECIMAL_PLACES).tolist()
        for centroid in best.clusterCenters()
    )


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    """Return the zero-based index of the centroid closest to `point`."""
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
