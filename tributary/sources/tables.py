"""Declared schemas of the feeds and the readers for them.

Nothing is inferred: every feed is read with the schema below, as a table
(``read_table``) or as a stream of files (``read_stream``).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "votes": T.StructType([
        T.StructField("ballot_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("constituency_id", T.IntegerType()),
        T.StructField("party", T.StringType()),
        T.StructField("cast_at", T.TimestampType()),
    ]),
    "sentence_feed": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("pos", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("sentence", T.StringType()),
    ]),
    "posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("author", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "charge_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "contacts": T.StructType([
        T.StructField("contact_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tel", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("seen_at", T.TimestampType()),
    ]),
    "contact_traits": T.StructType([
        T.StructField("contact_id", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("seen_at", T.TimestampType()),
    ]),
    "contact_places": T.StructType([
        T.StructField("contact_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("seen_at", T.TimestampType()),
    ]),
    "scores": T.StructType([
        T.StructField("score_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("bonus", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
    ]),
    "requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("args", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed as a bounded table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream of one feed.

    ``path`` may be a folder that receives new files or a single file; a
    single file is watched through a glob that matches only that file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _stream_path(path: str) -> str:
    if path.endswith(".parquet") or os.path.isfile(path):
        folder, base = os.path.split(path)
        return os.path.join(folder, f"[{base[0]}]{base[1:]}")
    return path


def scan(spark: SparkSession, path: str, schema: T.StructType, streaming: bool = False, fmt: str = "parquet") -> DataFrame:
    """Read records under declared field names, as a table or a stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).format(fmt).load(path)
