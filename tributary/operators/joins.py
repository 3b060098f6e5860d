"""Stream joins: within a batch, within a time window, and one-to-one.

``batch_join`` and ``window_join`` are plain equi-joins on an extra bucket
column, so Spark plans them as shuffle (or broadcast) joins and its adaptive
skew handling splits hot keys.

``one_to_one_join`` follows an arrival protocol that a relational join cannot
express: per key, rows of all sources are taken in time order; a row that
finds a pending row of every other source completes a match, which clears
the key; a row whose own source already has a pending row is a conflict; and
pending rows expire after a timeout.  Where a key is silent for longer than
the timeout nothing is pending any more, so its rows before and after the
silence are independent and may go to different tasks.  The rows are
hash-partitioned by key and busy period and sorted by ``(key, time, source)``;
one streaming pass over each sorted partition runs the protocol, carrying the
state of the current key only, so memory stays bounded however many rows a key
has.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.windows import window_start
from tributary.session import shuffle_partitions


def batch_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], batch: str = "batch_id", keep_batch: bool = True
) -> DataFrame:
    """Inner equi-join of rows in the same batch.

    Output: the keys, the batch id (when kept), then the other left fields,
    then the other right fields.  Null keys never join.
    """
    keys = [*on, batch]
    joined = left.join(right, on=keys, how="inner")
    rest_left = [c for c in left.columns if c not in keys]
    rest_right = [c for c in right.columns if c not in keys]
    lead = [*on, batch] if keep_batch else list(on)
    return joined.select(*lead, *rest_left, *rest_right)


def batch_completeness(partners: DataFrame, left: str = "left_batches", right: str = "right_batches", batch: str = "batch_id") -> DataFrame:
    """Per batch, how far two feeds met in it, from the lists of batches in which each key stood in either feed.

    ``n_left`` and ``n_right`` count keys; those of the left feed are
    ``n_matched`` (in both feeds), ``n_late`` (on the right only in a later
    batch) or ``n_missing``.
    """
    yes, no = F.lit(1).cast("long"), F.lit(0).cast("long")

    def on_left(b: Column) -> Column:
        matched = F.array_contains(right, b)
        later = ~matched & F.coalesce(F.array_max(right) > b, F.lit(False))
        return F.struct(
            b.alias(batch), yes.alias("n_left"), no.alias("n_right"), F.when(matched, yes).otherwise(no).alias("n_matched"),
            F.when(later, yes).otherwise(no).alias("n_late"), F.when(matched | later, no).otherwise(yes).alias("n_missing"),
        )

    def on_right(b: Column) -> Column:
        names = ("n_matched", "n_late", "n_missing")
        return F.struct(b.alias(batch), no.alias("n_left"), yes.alias("n_right"), *[no.alias(n) for n in names])

    rows = partners.select(F.inline(F.concat(F.transform(left, on_left), F.transform(right, on_right))))
    return rows.groupBy(batch).agg(*[F.sum(c).alias(c) for c in rows.columns if c != batch])


def window_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ts: str,
    right_ts: str,
    seconds: int,
    how: str = "inner",
    out: str = "window_start",
) -> DataFrame:
    """Equi-join of rows that fall in the same tumbling window of ``seconds``.

    ``how`` is ``inner`` or ``left``.  Output: the window start, the keys,
    the other left fields, then the other right fields.
    """
    lw = left.withColumn(out, window_start(left_ts, seconds))
    rw = right.withColumn(out, window_start(right_ts, seconds))
    keys = [out, *on]
    joined = lw.join(rw, on=keys, how=how)
    rest_left = [c for c in left.columns if c not in on]
    rest_right = [c for c in right.columns if c not in on]
    return joined.select(*keys, *rest_left, *rest_right)


def _protocol(names: list[str], payload_cols: dict[str, list[str]], timeout_us: int, out_cols: list[str], together: bool):
    n_sources = len(names)

    def emit_row(kind, source, key, ts, batch, payloads):
        row = {"kind": kind, "source": source, "key": key, "ts": ts, "row_batch": batch}
        for i, name in enumerate(names):
            values = payloads.get(i)
            for c in payload_cols[name]:
                row[f"{name}__{c}"] = None if values is None else values[c]
        return row

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key = object()
        pending: dict[int, tuple[int, dict]] = {}
        out: list[dict] = []

        def flush_expired(key, now_us):
            first = min((ts for ts, _ in pending.values()), default=None)
            for src in list(pending):
                ts, values = pending[src]
                if now_us is None or now_us - (first if together else ts) > timeout_us:
                    out.append(emit_row("expired", names[src], key, ts, values["_batch"], {src: values}))
                    del pending[src]

        for pdf in batches:
            cols = list(pdf.columns)
            for rec in pdf.itertuples(index=False, name=None):
                r = dict(zip(cols, rec))
                key, ts, src = r["_key"], int(r["_ts"]), int(r["_src"])
                if key != cur_key:
                    flush_expired(cur_key, None)
                    cur_key = key
                values = {c: r[f"{names[src]}__{c}"] for c in payload_cols[names[src]]}
                values["_batch"] = r["_batch"]
                flush_expired(key, ts)
                if src in pending:
                    out.append(emit_row("conflict", names[src], key, ts, r["_batch"], {src: values}))
                elif len(pending) == n_sources - 1:
                    parts = {s: v for s, (_, v) in pending.items()}
                    parts[src] = values
                    out.append(emit_row("matched", None, key, ts, None, parts))
                    pending.clear()
                else:
                    pending[src] = (ts, values)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=out_cols)
                out = []
        flush_expired(cur_key, None)
        if out:
            yield pd.DataFrame(out, columns=out_cols)

    return run


def _busy_periods(arrivals: DataFrame, timeout_us: int) -> DataFrame:
    """Add ``_period``: rows of a key in different periods are more than the timeout apart.

    Time is cut into slots just longer than the timeout; a period is a run of
    adjacent slots that have rows.  The window sees one row per key and slot,
    however many arrivals that slot has.
    """
    width = F.lit(timeout_us + 1)
    slotted = arrivals.withColumn("_slot", F.coalesce(F.col("_ts") - F.pmod("_ts", width), F.lit(0)))
    by_time = Window.partitionBy("_key").orderBy("_slot")
    before = F.lag("_slot").over(by_time)
    slots = slotted.select("_key", "_slot").distinct()
    opened = slots.withColumn("_opens", F.when(before.isNull() | (F.col("_slot") - before > width), F.col("_slot")))
    periods = opened.select("_key", "_slot", F.max("_opens").over(by_time).alias("_period"))
    return slotted.join(periods, ["_key", "_slot"]).select(*arrivals.columns, "_period")


def one_to_one_join(
    sources: Mapping[str, DataFrame], key: str, ts: str, timeout_seconds: int, batch: str = "batch_id", together: bool = False
) -> DataFrame:
    """Run the one-to-one arrival protocol over several sources.

    Each pending row has its own timeout.  With ``together``, a key's pending
    rows are one set: it expires as a whole, counted from its first row.

    Returns one row per outcome: ``kind`` is ``matched`` (one row per match,
    ``ts`` the time of the completing row and every source's fields filled),
    ``expired`` or ``conflict`` (one row per such input row, with ``source``,
    ``ts`` and ``row_batch`` of that row and its own fields filled).  Source
    fields are named ``<source>__<column>``.  Rows with a null key are
    ignored; at equal times, sources are taken in the given order.  A row
    without a time has no place in the order and stops the job.
    """
    names = list(sources)
    if len(names) < 2:
        raise ValueError("a join needs at least two sources")
    payload_cols = {n: [c for c in df.columns if c not in (key, ts, batch)] for n, df in sources.items()}
    key_type = sources[names[0]].schema[key].dataType
    batch_type = sources[names[0]].schema[batch].dataType

    tagged = []
    for i, name in enumerate(names):
        df = sources[name]
        cols = [
            F.col(key).alias("_key"),
            F.unix_micros(F.col(ts)).alias("_ts"),
            F.lit(i).alias("_src"),
            F.col(batch).alias("_batch"),
        ]
        for other in names:
            for c in payload_cols[other]:
                dtype = sources[other].schema[c].dataType
                value = F.col(c) if other == name else F.lit(None).cast(dtype)
                cols.append(value.alias(f"{other}__{c}"))
        tagged.append(df.where(F.col(key).isNotNull()).select(*cols))
    arrivals = tagged[0]
    for t in tagged[1:]:
        arrivals = arrivals.unionByName(t)

    payload_fields = [
        T.StructField(f"{other}__{c}", sources[other].schema[c].dataType) for other in names for c in payload_cols[other]
    ]
    out_schema = T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("key", key_type),
            T.StructField("ts", T.LongType()),
            T.StructField("row_batch", batch_type),
            *payload_fields,
        ]
    )
    # Rows of one source at one time are taken in a fixed order (batch, then
    # fields) so that the outcome does not depend on how the input was split.
    tie_break = ["_batch", *[f.name for f in payload_fields]]
    timeout_us = timeout_seconds * 1_000_000
    spread = _busy_periods(arrivals, timeout_us).repartition(shuffle_partitions(arrivals.sparkSession), "_key", "_period")
    ordered = spread.drop("_period").sortWithinPartitions("_key", "_ts", "_src", *tie_break)
    # pandas turns integers beside nulls into floats; as text they stay exact.
    exact = [f.name for f in out_schema if f.name != "ts" and isinstance(f.dataType, T.IntegralType)]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in exact else f.dataType) for f in out_schema])
    inner = {"key": "_key", "row_batch": "_batch"}
    result = ordered.withColumns({inner.get(c, c): F.col(inner.get(c, c)).cast("string") for c in exact}).mapInPandas(
        _protocol(names, payload_cols, timeout_us, out_schema.fieldNames(), together), as_text
    )
    result = result.withColumns({c: F.col(c).cast(out_schema[c].dataType) for c in exact})
    return result.withColumn("ts", F.timestamp_micros(F.col("ts"))).withColumnRenamed("key", key)
