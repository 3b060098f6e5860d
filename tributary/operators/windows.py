"""Time windows and count windows.

Time windows use Spark's ``window()``: epoch-aligned, ``[start, end)``, and
empty windows give no row.  They work unchanged on streams (with a watermark
to release state).  Count windows need a dense order; the skew-safe ranking
provides it for tables.  Count windows are evaluated on blocks of ``slide``
rows: each block is summed once and contributes its partial sums to the
``size / slide`` windows that contain it, instead of copying every row into
every window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.aggregates import long_sum
from tributary.operators.ordering import row_rank


def sliding_time_window(
    df: DataFrame, ts: str, size: str, slide: str, aggs: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregates over windows of ``size`` starting every ``slide``."""
    grouped = df.groupBy(F.window(ts, size, slide), *keys).agg(*aggs)
    return grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *[c for c in grouped.columns if c != "window"],
    )


def tumbling_time_window(df: DataFrame, ts: str, size: str, aggs: Sequence[Column], keys: Sequence[str] = ()) -> DataFrame:
    """Aggregates over disjoint windows of ``size``."""
    grouped = df.groupBy(F.window(ts, size), *keys).agg(*aggs)
    return grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *[c for c in grouped.columns if c != "window"],
    )


def window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def _blocks(df: DataFrame, order: Sequence[str], block: int, value: str | None) -> DataFrame:
    ranked = row_rank(df, [], order, "_rank")
    v = F.col(value) if value else F.lit(None).cast("long")
    return ranked.groupBy(((F.col("_rank") - 1) / block).cast("long").alias("_block")).agg(
        F.count(F.lit(1)).alias("_n"), long_sum(v).alias("_s")
    )


def tumbling_count_window(
    df: DataFrame, order: Sequence[str], size: int, value: str | None = None, out_no: str = "window_no"
) -> DataFrame:
    """Count and sum of ``value`` per consecutive block of ``size`` rows in ``order``.

    An unfinished last window gives nothing.
    """
    blocks = _blocks(df, order, size, value)
    return blocks.where(F.col("_n") == size).select(
        (F.col("_block") + 1).alias(out_no), F.col("_n").alias("n_rows"), F.col("_s").alias("total")
    )


def sliding_count_window(
    df: DataFrame, order: Sequence[str], size: int, slide: int, value: str | None = None, out_no: str = "window_no"
) -> DataFrame:
    """Every ``slide`` rows, count and sum of ``value`` over the last ``size`` rows.

    Window ``k`` ends at rank ``k * slide``; early windows are short; rows
    after the last multiple of ``slide`` belong to no window.
    """
    if size < slide or size % slide:
        raise ValueError("size must be a positive multiple of slide")
    span = size // slide
    blocks = _blocks(df, order, slide, value)
    spread = blocks.select(
        "_n", "_s", F.explode(F.sequence(F.col("_block") + 1, F.col("_block") + span)).alias("_k")
    )
    windows = spread.groupBy("_k").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    expected = F.least(F.col("_k") * slide, F.lit(size))
    return windows.where(F.col("_n") == expected).select(
        F.col("_k").cast("long").alias(out_no), F.col("_n").cast("long").alias("n_rows"), F.col("_s").cast("long").alias("total")
    )
