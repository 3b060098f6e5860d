"""Cutting ordered records into numbered batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordering import row_rank


def batch_slice(df: DataFrame, order: Sequence[str], size: int, out: str = "batch_id") -> DataFrame:
    """Number the rows in ``order`` and cut them into batches of ``size``.

    Every batch holds ``size`` rows except possibly the last.
    """
    ranked = row_rank(df, [], order, "_rank")
    return ranked.withColumn(out, (F.floor((F.col("_rank") - 1) / size) + 1).cast("long")).drop("_rank")


def partitioned_batch_slice(
    df: DataFrame, part: str, order: Sequence[str], take: int, out: str = "batch_id"
) -> DataFrame:
    """Each batch takes the next ``take`` rows of every source partition.

    A source partition is a column value, so feeds with few partitions are
    exactly the hot-key case; the ranking spreads each one over many tasks.
    """
    ranked = row_rank(df, [part], order, "_rank")
    return ranked.withColumn(out, (F.floor((F.col("_rank") - 1) / take) + 1).cast("long")).drop("_rank")
