"""Publishing results: text folders, key-value and wide-column tables, and
replay-safe per-batch tables.

Published tables are Parquet folders below a path the caller chooses
(usually under ``spark.checkpoint.dir``).  Values are JSON text, as a
key-value store would hold them; ``kv_multi_get`` reads them back with a
join and decodes them with ``from_json``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_sink(df: DataFrame, col: str, path: str) -> None:
    """Write one value of ``col`` per line into the text folder ``path``."""
    df.select(F.col(col).cast("string")).write.mode("errorifexists").text(path)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _json_value(value_cols: Sequence[str]) -> Column:
    if len(value_cols) == 1:
        # A single counter is stored as a bare JSON number.
        return F.col(value_cols[0]).cast("long").cast("string")
    return F.to_json(F.struct(*[F.col(c) for c in value_cols]))


def kv_export(
    state: DataFrame, key: str | Column, value_cols: Sequence[str], namespace: str | None = None
) -> DataFrame:
    """Totals as ``(namespace, key, value)`` with a JSON value.

    With ``namespace`` all keys sit under one hash name; otherwise it is null.
    """
    k = F.col(key) if isinstance(key, str) else key
    return state.select(
        F.lit(namespace).cast("string").alias("namespace"), k.cast("string").alias("key"), _json_value(value_cols).alias("value")
    )


def row_key(keys: Sequence[str]) -> Column:
    """The row key of a cell: a single key as it is, several as a JSON array."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.to_json(F.array(*[F.col(k).cast("string") for k in keys]))


def wide_column_export(
    state: DataFrame, keys: Sequence[str], family: str, qualifier: str, value_cols: Sequence[str]
) -> DataFrame:
    """One cell per key: ``(row_key, family, qualifier, value)``."""
    return state.select(
        row_key(keys).alias("row_key"), F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
        _json_value(value_cols).alias("value"),
    )


def write_sorted(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` in ``key`` order: range-partitioned and sorted within files."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def kv_multi_get(
    requested: DataFrame, key_col: str, kv: DataFrame, value_type: T.DataType | str, out: str, namespace: str | None = None
) -> DataFrame:
    """Look up many keys in a key-value table; absent keys give null."""
    table = kv.where(F.col("namespace").isNull() if namespace is None else F.col("namespace") == F.lit(namespace))
    if isinstance(value_type, str):
        value_type = T._parse_datatype_string(value_type)
    if isinstance(value_type, (T.StructType, T.ArrayType, T.MapType)):
        decoded = F.from_json(F.col("value"), value_type)
    else:
        # A bare JSON number or boolean reads back with a cast.
        decoded = F.col("value").try_cast(value_type)
    found = table.select(F.col("key").alias(key_col), decoded.alias(out))
    return requested.join(found, on=key_col, how="left")


def write_batch_table(df: DataFrame, path: str, batch: str = "batch_id") -> None:
    """Write the rows of each batch into ``batch=<id>`` folders of ``path``.

    Only the folders of the batches present are replaced, so a replayed batch
    overwrites its own earlier output and nothing else.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch)
        .parquet(path)
    )


def jdbc_state_sink(
    df: DataFrame, url: str, table: str, keys: Sequence[str] = ("tel",), batch: str = "txid",
    properties: dict[str, str] | None = None,
) -> None:
    """Append ``(key, total, txid, ...)`` rows to a relational table over JDBC.

    Rows whose ``(keys, batch)`` are already stored are left out first, so a
    write that failed half-way can simply be retried.
    """
    props = properties or {}
    spark = df.sparkSession
    try:
        stored = spark.read.jdbc(url, table, properties=props).select(*keys, batch)
        df = df.join(stored, on=[*keys, batch], how="left_anti")
    except Exception:  # the table does not exist yet: nothing is stored
        pass
    df.write.mode("append").jdbc(url, table, properties=props)


def jdbc_state_read(spark: SparkSession, keys: DataFrame, key: str, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Latest stored ``total``/``txid`` per requested key; a missing key gives 0, 0."""
    stored = spark.read.jdbc(url, table, properties=properties or {})
    latest = stored.groupBy(key).agg(F.max_by("total", "txid").alias("total"), F.max("txid").alias("txid"))
    return keys.join(latest, on=key, how="left").select(
        "*", F.coalesce("total", F.lit(0)).alias("_t"), F.coalesce("txid", F.lit(0)).alias("_x")
    ).drop("total", "txid").withColumnRenamed("_t", "total").withColumnRenamed("_x", "txid")
