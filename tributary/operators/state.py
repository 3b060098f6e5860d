"""Keyed totals kept across batches, and replay-safe forms of them.

On tables, the state after batch ``b`` is a running total over ``batch_id``;
the skew-safe running total computes it without sending a whole key (or the
whole table) to one task.  Streams keep the same totals in Spark's state
store (see ``tributary.streaming``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.aggregates import long_sum
from tributary.operators.ordering import running_total


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], out: str = "running_n") -> DataFrame:
    """A key's number of occurrences so far, on every row, in ``order``."""
    return running_total(df, keys, order, out)


def persistent_count(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Cumulative count per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def persistent_sum(df: DataFrame, keys: Sequence[str], value: str, out: str = "total") -> DataFrame:
    """Cumulative 64-bit sum per key."""
    return df.groupBy(*keys).agg(long_sum(value).alias(out))


def accumulate(state: DataFrame | None, partials: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add a batch's partial totals to stored totals; new keys are inserted.

    Repeated keys within ``partials`` are summed, not overwritten.
    """
    cols = [*keys, *values]
    merged = partials.select(*cols) if state is None else state.select(*cols).unionByName(partials.select(*cols))
    return merged.groupBy(*keys).agg(*[long_sum(v).alias(v) for v in values])


def transactional_global_count(
    batched: DataFrame, batch: str = "batch_id", out_n: str = "n", out_total: str = "total"
) -> DataFrame:
    """Rows per batch and the running total over batches in id order."""
    per_batch = batched.groupBy(batch).agg(F.count(F.lit(1)).alias(out_n))
    return running_total(per_batch, [], [batch], out_total, value=out_n)


def transactional_keyed_count(
    batched: DataFrame,
    keys: Sequence[str],
    batch: str = "batch_id",
    out_count: str = "cum_count",
    out_prev: str = "prev_count",
) -> DataFrame:
    """For each batch and key in it: the cumulative count and the count before.

    The previous count is null for a key seen for the first time.
    """
    per_batch = batched.groupBy(batch, *keys).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_total(per_batch, keys, [batch], out_count, value="_c")
    prev = F.col(out_count) - F.col("_c")
    return cum.select(batch, *keys, out_count, F.when(prev > 0, prev).cast("long").alias(out_prev))


def bucket_deltas(
    changes: DataFrame,
    keys: Sequence[str],
    width: int = 10,
    batch: str = "batch_id",
    count: str = "cum_count",
    prev: str = "prev_count",
) -> DataFrame:
    """Bucket moves of counts: ``+1`` for a new key's bucket; ``+1``/``-1`` when
    a key's bucket ``count // width`` changes; nothing otherwise."""
    new_bucket = F.floor(F.col(count) / width).cast("long")
    old_bucket = F.floor(F.col(prev) / width).cast("long")
    moves = (
        F.when(F.col(prev).isNull(), F.array(F.struct(new_bucket.alias("bucket"), F.lit(1).alias("delta"))))
        .when(
            new_bucket != old_bucket,
            F.array(
                F.struct(new_bucket.alias("bucket"), F.lit(1).alias("delta")),
                F.struct(old_bucket.alias("bucket"), F.lit(-1).alias("delta")),
            ),
        )
        .otherwise(F.array().cast("array<struct<bucket:bigint,delta:int>>"))
    )
    return changes.select(batch, *keys, F.inline(moves))


def bucket_histogram(deltas: DataFrame, batch: str = "batch_id", out: str = "n_words") -> DataFrame:
    """Keys per bucket after each batch, for every bucket the batch touched."""
    per_batch = deltas.groupBy(batch, "bucket").agg(F.sum("delta").cast("long").alias("_d"))
    hist = running_total(per_batch, ["bucket"], [batch], out, value="_d")
    return hist.select(batch, "bucket", out)


def choose_attempts(log: DataFrame, mode: str, batch: str = "batch_id", attempt: str = "attempt") -> DataFrame:
    """Rows of the attempt that counts for each batch: the first (transactional)
    or the last (opaque) attempt present; every row when non-transactional."""
    if mode == "non_transactional":
        return log
    pick = F.min(attempt) if mode == "transactional" else F.max(attempt)
    chosen = log.groupBy(batch).agg(pick.alias(attempt))
    return log.join(chosen, on=[batch, attempt], how="left_semi")


def replay_safe_totals(
    log: DataFrame,
    keys: Sequence[str],
    value: str,
    mode: str,
    batch: str = "batch_id",
    attempt: str = "attempt",
    record: str | None = None,
    out: str = "total",
    counted: Column | None = None,
) -> DataFrame:
    """Totals over a delivery log in which batches may be delivered again.

    ``non_transactional`` adds every delivery; ``transactional`` counts only
    the first attempt of a batch and reports the last batch that contributed
    (``txid``); ``opaque`` counts the last attempt, and also reports the total
    before that batch (``prev_total``, null when it was the key's first).
    ``record`` names a column identifying a record within an attempt; copies
    of a record count once.  ``counted`` filters the records that contribute
    (for example valid lines); the attempt of a batch is chosen among all
    delivered rows before that filter.
    """
    if mode not in ("non_transactional", "transactional", "opaque"):
        raise ValueError(f"unknown mode {mode!r}")
    rows = choose_attempts(log, mode, batch, attempt)
    if counted is not None:
        rows = rows.where(counted)
    if mode == "non_transactional":
        return rows.groupBy(*keys).agg(long_sum(value).alias(out))
    if record is not None:
        rows = rows.dropDuplicates([batch, attempt, record])
    if mode == "transactional":
        return rows.groupBy(*keys).agg(long_sum(value).alias(out), F.max(batch).alias("txid"))
    per_batch = rows.groupBy(*keys, batch).agg(long_sum(value).alias("_b"))
    return per_batch.groupBy(*keys).agg(
        F.sum("_b").cast("long").alias(out),
        F.max(batch).alias("txid"),
        F.when(F.count(F.lit(1)) > 1, F.sum("_b") - F.max_by("_b", batch)).cast("long").alias(f"prev_{out}"),
    )
