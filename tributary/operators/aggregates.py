"""Aggregates that restart with every batch.

A batch is the ``batch_id`` column of the data.  Each aggregate is one
``groupBy`` so Spark plans a partial (map-side) aggregation before the
shuffle: a hot key costs one row per map task, not one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_sum(c: str | Column) -> Column:
    """Sum as a 64-bit integer, 0 when every input is null."""
    value = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(value.cast("long")), F.lit(0).cast("long"))


def logical_partition(c: str | Column, n: int) -> Column:
    """A reproducible partition number in ``0..n-1`` for an integer column."""
    value = F.col(c) if isinstance(c, str) else c
    return F.pmod(value, F.lit(n)).cast("int")


def batch_group_count(df: DataFrame, keys: Sequence[str], batch: str = "batch_id", out: str = "n") -> DataFrame:
    """Rows per key within each batch."""
    return df.groupBy(batch, *keys).agg(F.count(F.lit(1)).alias(out))


def batch_group_sum(
    df: DataFrame, keys: Sequence[str], value: str, batch: str = "batch_id", out: str = "total"
) -> DataFrame:
    """Sum of ``value`` per key within each batch (null keys form one group)."""
    return df.groupBy(batch, *keys).agg(long_sum(value).alias(out))


def batch_sum(df: DataFrame, value: str, batch: str = "batch_id", out: str = "total") -> DataFrame:
    """One sum per batch, 0 when all values are null."""
    return df.groupBy(batch).agg(long_sum(value).alias(out))


def batch_count(df: DataFrame, batch: str = "batch_id", out: str = "n") -> DataFrame:
    """Rows per batch."""
    return df.groupBy(batch).agg(F.count(F.lit(1)).alias(out))


def partition_sum(
    df: DataFrame, part: Column, n: int, value: str, batch: str = "batch_id", part_out: str = "part_no", out: str = "total"
) -> DataFrame:
    """One sum per batch and logical partition ``0..n-1``, with zeros for empty ones.

    A single aggregation computes all ``n`` sums side by side, which are then
    unpivoted; no grid of batches has to be built and joined.
    """
    sums = [
        F.coalesce(F.sum(F.when(part == F.lit(i), F.col(value).cast("long"))), F.lit(0).cast("long")).alias(f"_p{i}")
        for i in range(n)
    ]
    wide = df.groupBy(batch).agg(*sums)
    cells = F.array(*[F.struct(F.lit(i).cast("int").alias(part_out), F.col(f"_p{i}").alias(out)) for i in range(n)])
    return wide.select(batch, F.inline(cells))


def partition_group_sum(
    df: DataFrame, part: Column, keys: Sequence[str], value: str, batch: str = "batch_id", part_out: str = "part_no", out: str = "total"
) -> DataFrame:
    """Sum per key within each batch and logical partition, partitions not merged."""
    return df.withColumn(part_out, part).groupBy(batch, part_out, *keys).agg(long_sum(value).alias(out))


def partition_value_counts(
    df: DataFrame, part: Column, col: str, batch: str = "batch_id", part_out: str = "part", out: str = "n"
) -> DataFrame:
    """One ``(value, count)`` row per distinct non-null value of a partition and batch."""
    return (
        df.where(F.col(col).isNotNull())
        .withColumn(part_out, part)
        .groupBy(batch, part_out, col)
        .agg(F.count(F.lit(1)).alias(out))
    )


def category_tally(
    df: DataFrame, keys: Sequence[str], col: str, categories: Sequence[str], names: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """One counter per category per key.

    With ``strict`` an unknown category raises; otherwise such rows are
    expected to be filtered out beforehand.
    """
    names = list(names or [c.lower() for c in categories])
    counts = [F.count_if(F.col(col) == F.lit(c)) for c in categories]
    if strict:
        # The check is part of the first counter, so the optimizer cannot prune it.
        unknown = F.count_if(~F.coalesce(F.col(col).isin(*categories), F.lit(False)))
        counts[0] = F.when(unknown > 0, F.raise_error(F.lit(f"{col}: unknown category"))).otherwise(counts[0])
    return df.groupBy(*keys).agg(*[c.cast("long").alias(name) for c, name in zip(counts, names)])
