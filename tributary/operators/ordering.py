"""Running totals, maxima and ranks in a stream order, without a hot-key bottleneck.

A window function ``sum(v) over (partition by key order by o)`` sends every row
of a key to one task.  When one key holds a large share of the rows (a common
word, a busy constituency, a feed with few source partitions) that task holds
the whole key.  ``running_total`` computes the same result with every step
balanced and inside the JVM:

1. Range-partition the rows by ``(keys, order)``.  A hot key is cut into many
   contiguous partitions; all rows with equal ``(keys, order)`` share one.
   Each row is tagged with its partition id.
2. Write the rows as a table bucketed so that each range is exactly one
   bucket, below the shared checkpoint folder.  This fixes the partition ids
   (however often the result is read) and cuts the lineage; reading it back
   is already partitioned by range, so
3. a window ``partitionBy(range, keys)`` gives the partition-local running
   sums without another shuffle, and
4. a key continues from earlier partitions only when it is the first key of
   its partition.  A table with one row per partition (so its size is bounded
   by the partition count) gives that carry-in; it is broadcast and added.

The table leaves the catalog at once; its files stay below the checkpoint
folder, because results are read lazily.

Ties in the order (identical rows) get consecutive values in an unspecified
order, exactly like ``row_number``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import scratch_database, shuffle_partitions, work_path

_PID = "_rt_pid"
_BUCKET = "_rt_bucket"
_VAL = "_rt_val"

# For each partition count n, one integer per partition id p whose bucket
# (pmod(hash(value), n), the rule Spark buckets tables by) is p.
_BUCKET_VALUES: dict[int, list[int]] = {}


def _bucket_values(spark: SparkSession, n: int) -> list[int]:
    """Integers that land in buckets 0..n-1, one each, found by a small Spark job."""
    if n not in _BUCKET_VALUES:
        span = 32 * n
        while True:
            found = (
                spark.range(span)
                .select(F.col("id").cast("int").alias("v"))
                .groupBy(F.pmod(F.hash("v"), F.lit(n)).alias("b"))
                .agg(F.min("v").alias("v"))
                .collect()
            )
            if len(found) == n:
                break
            span *= 4
        values = [0] * n
        for row in found:
            values[row["b"]] = row["v"]
        _BUCKET_VALUES[n] = values
    return _BUCKET_VALUES[n]


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    out: str | Sequence[str],
    value: str | Column | Sequence[str | Column] | None = None,
    num_partitions: int | None = None,
    number: str = "long",
) -> DataFrame:
    """Append ``out``: the inclusive running sum of ``value`` per ``keys`` in ``order``.

    With ``value=None`` this is ``row_number()``.  With ``keys=[]`` it is a
    global running total.  Null values count as 0.  Several values can be
    summed in the same pass: give lists for ``value`` and ``out``.  Sums have
    the type ``number``.

    ``order`` is given as column names (or columns over them); the ordered
    rows are stored once as a bucketed table below ``spark.checkpoint.dir``.
    """
    outs = [out] if isinstance(out, str) else list(out)
    zero = F.lit(0).cast(number)
    if value is None:
        values = [F.lit(1).cast(number)]
    else:
        raw = [value] if isinstance(value, (str, Column)) else list(value)
        values = [F.coalesce((F.col(v) if isinstance(v, str) else v).cast(number), zero) for v in raw]
    if len(values) != len(outs):
        raise ValueError("give one output name per value")

    def added(local: Column, carried: Column) -> Column:
        return (local + F.coalesce(carried, zero)).cast(number)

    return _running(df, keys, order, outs, values, F.sum, added, Window.currentRow, num_partitions)


def earlier_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, value: str, num_partitions: int | None = None
) -> DataFrame:
    """Append ``out``: the greatest ``value`` of the key's rows that stand strictly before the row in ``order``.

    Rows at one place in the order do not see each other.  Null where no
    earlier row has a value.
    """
    places = df.groupBy(*keys, *order).agg(F.max(value).alias(out))
    earlier = _running(places, keys, order, [out], [F.col(out)], F.max, F.greatest, -1, num_partitions)
    same = [df[c].eqNullSafe(earlier[c]) for c in (*keys, *order)]
    return df.join(earlier, same, "left").select(*[df[c] for c in df.columns], earlier[out])


def running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], out: Sequence[str], value: Sequence[str | Column],
    before: bool = False, num_partitions: int | None = None,
) -> DataFrame:
    """Append ``out``: for each ``value`` the greatest so far per ``keys`` in ``order``, with ``before`` without the row itself.

    A value may be a struct; one that starts with the order is then the newest
    so far.  Nulls are passed over.  No two rows of a key may share a place in
    the order.
    """
    values = [F.col(v) if isinstance(v, str) else v for v in value]
    return _running(df, keys, order, out, values, F.max, F.greatest, -1 if before else Window.currentRow, num_partitions)


def _running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    outs: Sequence[str],
    values: Sequence[Column],
    combine: Callable[[Column | str], Column],
    carry: Callable[[Column, Column], Column],
    upto: int,
    num_partitions: int | None,
) -> DataFrame:
    """Each row with the aggregate ``combine`` of its key's values up to row ``upto`` from it, under the names ``outs``.

    ``carry`` joins the result within a partition with that of the partitions before.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    key_cols = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    vals = [f"{_VAL}{i}" for i in range(len(values))]
    base_cols = [c for c in df.columns if c not in outs]
    buckets = F.lit(_bucket_values(spark, n))
    staged = (
        df.select("*", *[v.alias(name) for v, name in zip(values, vals)])
        .repartitionByRange(n, *[F.col(k) for k in key_cols], *order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_BUCKET, F.element_at(buckets, F.col(_PID) + 1))
    )
    table = f"{scratch_database(spark)}.running_total_{uuid.uuid4().hex}"
    # Each range partition writes exactly one bucket, so every bucket read back
    # holds exactly one range.
    staged.write.bucketBy(n, _BUCKET).option("path", work_path(spark, "running-total")).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")

    key_struct = F.struct(*[F.col(k) for k in key_cols]) if key_cols else F.struct(F.lit(0).alias("k"))
    # One row per non-empty partition: its first key, its last key and the
    # sums of the last key's values within it.
    per_key = stored.groupBy(_BUCKET, _PID, key_struct.alias("_key")).agg(*[combine(v).alias(v) for v in vals])
    edges = per_key.groupBy(_BUCKET, _PID).agg(
        F.min("_key").alias("_first"),
        F.max("_key").alias("_last"),
        *[F.max_by(v, "_key").alias(f"_last_{v}") for v in vals],
    )
    by_pid = Window.orderBy(_PID)
    run_of_last = Window.partitionBy("_last").orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Partitions holding one key are contiguous, so the carry-in of a
    # partition is the running sum of its first key up to the previous one.
    continues = F.lag("_last").over(by_pid) == F.col("_first")
    offsets = edges.select(
        _PID,
        "_first",
        *[
            F.when(continues, F.lag(combine(f"_last_{v}").over(run_of_last)).over(by_pid)).alias(f"_offset_{v}")
            for v in vals
        ],
    )
    # The stored table is bucketed by range, so this window needs no shuffle.
    local = Window.partitionBy(_BUCKET, *key_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, upto
    )
    with_local = stored.select("*", *[combine(v).over(local).alias(f"_local_{v}") for v in vals])
    # At most one row per partition: a proven bound, so broadcasting is safe.
    joined = with_local.join(F.broadcast(offsets), on=_PID, how="left")
    same_key = key_struct.eqNullSafe(F.col("_first"))
    return joined.select(
        *[F.col(c) for c in base_cols],
        *[
            carry(F.col(f"_local_{v}"), F.when(same_key, F.col(f"_offset_{v}"))).alias(o)
            for v, o in zip(vals, outs)
        ],
    )


def row_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], out: str = "rank") -> DataFrame:
    """``row_number()`` per ``keys`` in ``order`` (1-based), skew-safe."""
    return running_total(df, keys, order, out, value=None)
