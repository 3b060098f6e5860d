"""Totals that are committed batch by batch, with a log that recognises batches delivered again.

The log is a table below a folder of its own.  Each row says what a batch added
to a key and the key's total after it.  A batch is committed once: when it
comes again, nothing is added, and its stored rows are what it gets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.ordering import running_total
from tributary.sources.tables import read_if_written


class BatchOrderError(ValueError):
    """A new batch has a lower id than one that is already committed."""


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """All committed rows: the batch id, the keys, ``added``, ``total``, and any other columns that came with the changes."""
    return spark.read.parquet(log).drop("epoch")


def commit_batches(
    log: str, changes: DataFrame, keys: Sequence[str] = (), batch: str = "batch_id", epoch: int | None = None, number: str = "long"
) -> DataFrame:
    """Commit the batches of ``changes`` that the log lacks, in order of their ids, and return the whole log.

    ``changes`` has one row per batch and key with what it ``added``.  All new
    batches of a call become visible together.  ``epoch`` numbers the call: the
    same number again, as when a stream repeats a micro-batch after a failure,
    replaces what that call wrote by the same rows.  Without it each call gets
    the next number.

    New batches must come in order: one with an id below a committed one raises
    ``BatchOrderError``, because later totals are already stored.
    """
    spark = changes.sparkSession
    logged = read_if_written(spark, log)
    if epoch is None:
        epoch = 0 if logged is None else 1 + logged.agg(F.max("epoch")).first()[0]
    carried = None
    if logged is not None:
        earlier = logged.where(F.col("epoch") < epoch)
        changes = changes.join(earlier.select(batch).distinct(), batch, "left_anti")
        newest = earlier.agg(F.max(batch)).first()[0]
        if newest is not None and not changes.where(F.col(batch) < newest).isEmpty():
            raise BatchOrderError(f"a batch before {newest} was not committed in its turn")
        carried = earlier.groupBy(*keys).agg(F.max_by("total", batch).alias("added")).where("added is not null")
        if keys:
            carried = carried.join(changes.select(*keys).distinct(), list(keys), "left_semi")
    rows = changes.withColumn("_new", F.lit(True))
    if carried is not None:
        rows = rows.unionByName(carried.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    totals = running_total(rows, keys, ["_new", batch], "total", "added", number=number).where("_new").drop("_new")
    totals.write.mode("overwrite").parquet(f"{log}/epoch={epoch}")
    return read_log(spark, log)
