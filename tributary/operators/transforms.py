"""Projections, filters, recoding, routing and merging of records.

All of them are single-pass column expressions: they accept bounded tables and
streaming DataFrames alike, and Catalyst pushes their filters and projections
into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named fields, in the given order."""
    return df.select(*cols)


def derive_sum(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Append ``a + b`` as a 64-bit integer, keeping the inputs; null if either is null."""
    return df.withColumn(out, F.col(a).cast("long") + F.col(b).cast("long"))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` holds ``text`` as a literal, case-sensitive substring."""
    return df.where(F.col(col).contains(F.lit(text)))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose raw ``col`` starts with ``prefix``."""
    return df.where(F.col(col).startswith(F.lit(prefix)))


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null in ``cols`` (NaN is kept, unlike ``dropna``)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))
    return df.where(cond)


def recode(df: DataFrame, col: str, mapping: Mapping[str, str], out: str | None = None) -> DataFrame:
    """Map exact values of ``col`` through ``mapping``; rows with other values are dropped."""
    target = out or col
    expr: Column | None = None
    for source, dest in mapping.items():
        expr = F.when(F.col(col) == F.lit(source), F.lit(dest)) if expr is None else expr.when(
            F.col(col) == F.lit(source), F.lit(dest)
        )
    return df.withColumn(target, expr).where(F.col(target).isNotNull())


def split_by(df: DataFrame, col: str, values: Sequence[object]) -> dict[object, DataFrame]:
    """One filtered branch per value (the branches share the source)."""
    return {v: filter_equals(df, col, v) for v in values}


def merge(*dfs: DataFrame) -> DataFrame:
    """Combine streams positionally, keeping duplicates and the first input's names."""
    return reduce(lambda a, b: a.union(b), dfs)


def fan_out(df: DataFrame, branches: Sequence[str], col: str = "branch") -> DataFrame:
    """Every row once per branch, tagged with the branch name.

    One scan feeds all branches: the rows are multiplied with a generator
    instead of re-reading the source once per consumer.
    """
    return df.select(F.explode(F.array(*[F.lit(b) for b in branches])).alias(col), "*")


def route_by_prefix(df: DataFrame, col: str, routes: Mapping[str, str], out: str = "route") -> DataFrame:
    """Tag each row with the first route whose prefix its raw ``col`` starts with.

    ``routes`` maps route name to prefix, tried in order; rows matching no
    route are dropped.
    """
    expr: Column | None = None
    for name, prefix in routes.items():
        cond = F.col(col).startswith(F.lit(prefix))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.select(expr.alias(out), "*").where(F.col(out).isNotNull())


def partition_profile(df: DataFrame, n: int, keys: Sequence[str] = (), out: str = "partition") -> DataFrame:
    """Spread rows over ``n`` partitions (by ``keys`` when given, else evenly)
    and tag each row with the partition it landed in."""
    spread = df.repartition(n, *keys) if keys else df.repartition(n)
    return spread.withColumn(out, F.spark_partition_id())


def peek(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while counting them.

    The count is available as ``observation.get["rows"]`` once the returned
    DataFrame has been consumed by an action (or, on a stream, in the
    query's progress reports under ``observedMetrics``).
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
