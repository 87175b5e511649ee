"""Typed readers for the landed event tables, batch and stream.

Every table is read with an explicit schema: no inference pass over the data,
and a stream cannot start without one. A table lives either as a single
``<name>.parquet`` file or as a folder of that name holding many files; both
layouts are read the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.sources.files import is_file

PAGE_HITS = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
])

WEB_ACCESS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("access_time", T.TimestampType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("referrer", T.StringType()),
])

RECORD_LOG = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

SENSOR_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("site", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

WEATHER_OBS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("site", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

NODE_REPORTS = T.StructType([
    T.StructField("rx_id", T.LongType()),
    T.StructField("network", T.LongType()),
    T.StructField("client", T.BinaryType()),
    T.StructField("parent", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("reachable", T.BooleanType()),
])

TEMP_SERIES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("value", T.DoubleType()),
])

TXN_LOG = T.StructType([
    *[f for f in RECORD_LOG.fields if f.name != "timestamp_type"],
    T.StructField("producer_id", T.LongType()),
    T.StructField("transactional", T.BooleanType()),
    T.StructField("kind", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "page_hits": PAGE_HITS,
    "web_access": WEB_ACCESS,
    "record_log": RECORD_LOG,
    "sensor_messages": SENSOR_MESSAGES,
    "weather_obs": WEATHER_OBS,
    "node_reports": NODE_REPORTS,
    "temp_series": TEMP_SERIES,
    "txn_log": TXN_LOG,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream, files in arrival (name) order.

    A folder of files streams file by file; a single-file table is matched
    inside its parent folder with a glob filter, because the file source only
    watches folders.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        return (reader.option("pathGlobFilter", os.path.basename(path))
                .parquet(os.path.dirname(path)))
    return reader.parquet(path)
