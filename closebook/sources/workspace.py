"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from closebook.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark).rstrip('/')}/closebook-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def resolve_store(spark: SparkSession, store: str | None) -> str:
    """Return the root path for a job's tables: `store`, or a scratch directory for a trial run."""
    return create_scratch_folder(spark) if store is None else str(store)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint, but also gives downstream steps accurate size
    statistics for join planning and allows column pruning.
    """
    location = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_and_measure(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_exprs)), observation.get
