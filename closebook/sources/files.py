"""File system helpers for stored tables, supporting any file system that Spark can write to."""

import re

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names non-recursively; return an empty list if it is missing."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate in the JVM, since fetching entries individually takes several Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def list_file_metadata(spark: SparkSession, location: str) -> list[str]:
    """List the path, size and modification time of a file or of a directory's direct children."""
    fs, path = _resolve(spark, location)
    listing = spark._jvm.scala.Predef.genericWrapArray(fs.listStatus(path)).mkString(
        "\n"
    )
    return sorted(re.sub(r"access_time=\d+", "", listing).splitlines())


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, path = _resolve(spark, location)
    overwrite_text(spark, f"{location}.draft", text)
    if not fs.rename(path.suffix(".draft"), path):
        raise OSError(f"could not create {location}")


def overwrite_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file in place. A failure may leave it truncated."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, path = _resolve(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
