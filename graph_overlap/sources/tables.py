"""Readers for the three friendship tables, each with a fixed schema.

Only the columns a job asks for reach the Parquet scan, and filters placed on
the returned DataFrame are pushed into it by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from graph_overlap.sources.storage import table_path

FRIEND_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

FRIEND_ARCS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("friend_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

FRIEND_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("friend_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("client", T.StringType()),
    ]
)


def read_friend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw adjacency lines: ``file_name, line_no, value``."""
    return spark.read.schema(FRIEND_LINES_SCHEMA).parquet(table_path(folder, "friend_lines"))


def read_friend_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-table export: ``user_id, friend_id, created_at``."""
    return spark.read.schema(FRIEND_ARCS_SCHEMA).parquet(table_path(folder, "friend_arcs"))


def read_friend_events(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered friendship events, one row per delivery."""
    return spark.read.schema(FRIEND_EVENTS_SCHEMA).parquet(table_path(folder, "friend_events"))
