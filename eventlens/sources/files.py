"""Questions about files, asked of the file system that holds them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    system, place = _located(spark, path)
    return system.exists(place) and system.getFileStatus(place).isFile()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` ran to its end. Storage faults raise."""
    system, place = _located(spark, f"{path}/_SUCCESS")
    return system.exists(place)


def written_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers n, ascending, of the complete writes ``path/<prefix>n``."""
    system, place = _located(spark, f"{path}/{prefix}*/_SUCCESS")
    found = system.globStatus(place) or []
    return sorted(int(f.getPath().getParent().getName()[len(prefix):]) for f in found)


def remove(spark: SparkSession, pattern: str) -> None:
    """Delete the folders that match ``pattern``. Callers name only folders that they wrote."""
    system, place = _located(spark, pattern)
    for found in system.globStatus(place) or []:
        system.delete(found.getPath(), True)
