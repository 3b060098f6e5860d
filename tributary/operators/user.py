"""Extension points for user code, over Arrow batches.

A Column expression is always the first choice; these helpers are for logic
that built-in functions cannot express.  Helpers without groups hand user code
pandas batches (never single rows through Py4J).  Grouped helpers stream a
group's rows in chunks, each a list of values by column, so that memory does not
grow with a group and many small groups stay cheap:

* ``flat_map``: zero or more output rows per input row, appended to it.
* ``keep_if``: a vectorised predicate.
* ``combine``: a mergeable aggregate, merged with vectorised pandas group-bys.
  Partials are merged inside each partition before the shuffle, so a hot key
  sends one partial per partition.
* ``fold`` and ``aggregate_groups``: sequential accumulators over each group's
  rows in a given order.  Rows are hash-partitioned by key and sorted; one
  pass carries the accumulator of the current group only.
* ``register_accumulator``: the same from a SQL statement, as a table function.
* ``window_apply``: ``aggregate_groups`` over time windows.
* ``stateful_apply``: per-key state carried across batches, on a table (sorted
  pass) or a stream (``applyInPandasWithState``).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tributary.session import shuffle_partitions

Key = tuple
#: A chunk of a group's rows: a list of values for every column.
Rows = dict[str, list]


def _key_of(values: Sequence[Any]) -> Key:
    return tuple(None if (v is None or (isinstance(v, float) and pd.isna(v))) else v for v in values)


def _runs(pdf: pd.DataFrame, keys: Sequence[str]) -> Iterator[tuple[Key, Rows]]:
    """Consecutive runs of equal keys in a key-sorted batch.

    A run may be a single row, so it is cut from plain lists: a pandas frame for each would cost far more than user code.
    """
    if pdf.empty:
        return
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    columns = []
    for k in keys:
        col = pdf[k]
        prev = col.shift()
        same = ((col == prev) | (col.isna() & prev.isna())).fillna(False).to_numpy(dtype=bool)
        change |= ~same
        columns.append(col.astype(object).where(col.notna(), None).tolist())
    starts = np.flatnonzero(change).tolist() + [n]
    names, values = pdf.columns.tolist(), [pdf[c].tolist() for c in pdf.columns]
    firsts = zip(*([c[a] for a in starts[:-1]] for c in columns))
    for key, a, b in zip(firsts, starts[:-1], starts[1:]):
        yield key, dict(zip(names, [v[a:b] for v in values]))


def _frame(rows: list[dict], schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=schema.fieldNames())


def flat_map(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    out_fields: Sequence[T.StructField],
    in_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Append the outputs of ``fn`` to the rows they came from.

    ``fn`` gets a batch of rows (the ``in_cols``, all columns by default,
    index 0..n-1) and returns a DataFrame with the ``out_fields`` columns whose
    index says which input row each output row belongs to: a label may repeat
    (several outputs) or be absent (none).

    Only the inputs and the outputs cross into Python: each row's outputs
    come back as one array, and Spark's generator repeats the row's own
    fields for them.
    """
    cols = list(in_cols or df.columns)
    names = [f.name for f in out_fields]
    item = T.StructType(list(out_fields))

    @F.pandas_udf(T.ArrayType(item))
    def outputs(rows: pd.DataFrame) -> pd.Series:
        rows = rows.reset_index(drop=True)
        produced = fn(rows)
        records = produced[names].to_dict("records")
        grouped: dict = {}
        for label, record in zip(produced.index.tolist(), records):
            grouped.setdefault(label, []).append(record)
        return pd.Series([grouped.get(i, []) for i in range(len(rows))])

    return df.select("*", F.inline(outputs(F.struct(*[F.col(c) for c in cols]))))


def keep_if(df: DataFrame, cols: Sequence[str], fn: Callable[..., pd.Series]) -> DataFrame:
    """Rows for which the vectorised predicate ``fn(*series)`` is true."""
    predicate = F.pandas_udf(fn, T.BooleanType())
    return df.where(F.coalesce(predicate(*[F.col(c) for c in cols]), F.lit(False)))


def combine(
    df: DataFrame,
    keys: Sequence[str],
    init: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame, list[str]], pd.DataFrame],
    acc_fields: Sequence[T.StructField],
    zero: dict | None = None,
) -> DataFrame:
    """A mergeable aggregate per key.

    ``init(rows)`` returns one accumulator per row (columns ``acc_fields``).
    ``merge(accs, by)`` reduces a frame of accumulators to one row per value
    of the ``by`` columns (for example with ``accs.groupby(by).agg(...)``); it
    must be associative and commutative.  ``zero`` is the accumulator of no
    rows, returned for an empty input when ``keys`` is empty.

    Partials are merged inside each partition before the shuffle, so a key
    sends at most one partial per partition; the partials are then
    hash-partitioned by key and merged again.
    """
    group_keys = list(keys) if keys else ["_all"]
    key_fields = [df.schema[k] for k in keys] if keys else [T.StructField("_all", T.IntegerType())]
    schema = T.StructType(key_fields + list(acc_fields))
    acc_names = [f.name for f in acc_fields]
    columns = [*group_keys, *acc_names]

    def reduce_frame(frame: pd.DataFrame) -> pd.DataFrame:
        merged = merge(frame, group_keys)
        if not isinstance(merged.index, pd.RangeIndex) or any(k not in merged.columns for k in group_keys):
            merged = merged.reset_index()
        return merged[columns]

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            accs = init(pdf).reset_index(drop=True)
            key_part = pdf[list(keys)] if keys else pd.DataFrame({"_all": [0] * len(pdf)})
            part = pd.concat([key_part.reset_index(drop=True), accs[acc_names]], axis=1)
            merged = reduce_frame(part if merged is None else pd.concat([merged, part], ignore_index=True))
        if merged is not None and not merged.empty:
            yield merged

    def finals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged = None
        for pdf in batches:
            if pdf.empty:
                continue
            merged = reduce_frame(pdf if merged is None else pd.concat([merged, pdf], ignore_index=True))
        if merged is not None and not merged.empty:
            yield merged

    partial = df.mapInPandas(partials, schema)
    if not keys:
        zero_rows = [tuple([0] + [zero[n] for n in acc_names])] if zero else []
        partial = partial.unionByName(df.sparkSession.createDataFrame(zero_rows, schema)).repartition(1)
        return partial.mapInPandas(finals, schema).drop("_all")
    return partial.repartition(*keys).mapInPandas(finals, schema)


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    init: Callable[[Key], Any],
    aggregate: Callable[[Any, Rows], Any],
    complete: Callable[[Key, Any], list[dict]],
    schema: T.StructType,
) -> DataFrame:
    """Run an accumulator over each group's rows in ``order``.

    ``init(key)`` starts a group, ``aggregate(acc, rows)`` consumes the next
    chunk of its rows (in order) and returns the accumulator, and
    ``complete(key, acc)`` returns the group's output rows as dicts.
    """
    if not keys:
        raise ValueError("aggregate_groups needs at least one key column")
    ordered = df.repartition(shuffle_partitions(df.sparkSession), *keys).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Key | None = None
        acc: Any = None
        out: list[dict] = []
        for pdf in batches:
            for key, rows in _runs(pdf, keys):
                if current is None or key != current:
                    if current is not None:
                        out.extend(complete(current, acc))
                    current, acc = key, init(key)
                acc = aggregate(acc, rows)
            if len(out) >= 10_000:
                yield _frame(out, schema)
                out = []
        if current is not None:
            out.extend(complete(current, acc))
        if out:
            yield _frame(out, schema)

    return ordered.mapInPandas(run, schema)


def register_accumulator(
    spark: SparkSession, name: str, init: Callable[[], Any], step: Callable[[Any, Row], Any], complete: Callable[[Any], Iterable[tuple]],
    schema: T.StructType | str,
) -> None:
    """Make a user's accumulator callable from SQL as a table function over groups of rows.

    ``select * from name(table(t) partition by k order by o)`` starts each group
    with ``init()``, calls ``step(acc, row)`` for its rows in order, and returns
    the rows of ``complete(acc)``.  A group is held by one task, one row at a time.
    """
    class Accumulator:
        def __init__(self) -> None:
            self.acc = init()

        def eval(self, row: Row) -> None:
            self.acc = step(self.acc, row)

        def terminate(self) -> Iterator[tuple]:
            yield from complete(self.acc)

    spark.udtf.register(name, F.udtf(Accumulator, returnType=schema))


def fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    zero: Callable[[], Any],
    step: Callable[[Any, dict], Any],
    finish: Callable[[Key, Any], dict],
    schema: T.StructType,
) -> DataFrame:
    """Fold each group's rows one at a time, in ``order``: ``acc = step(acc, row)``
    from ``zero()``; ``finish(key, acc)`` gives the group's one output row."""

    def aggregate(acc: Any, rows: Rows) -> Any:
        for values in zip(*rows.values()):
            acc = step(acc, dict(zip(rows, values)))
        return acc

    return aggregate_groups(df, keys, order, lambda _k: zero(), aggregate, lambda k, a: [finish(k, a)], schema)


def window_apply(
    df: DataFrame,
    ts: str,
    size_seconds: int,
    slide_seconds: int,
    init: Callable[[Key], Any],
    aggregate: Callable[[Any, Rows], Any],
    complete: Callable[[Key, Any], list[dict]],
    schema: T.StructType,
) -> DataFrame:
    """User code over all rows of each time window (epoch-aligned,
    ``[start, start + size)``, one every ``slide``); the group key passed to
    the callbacks is ``(window_start, window_end)``."""
    windowed = df.select(F.window(ts, f"{size_seconds} seconds", f"{slide_seconds} seconds").alias("_w"), "*").select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *df.columns
    )
    return aggregate_groups(windowed, ["window_start", "window_end"], [ts], init, aggregate, complete, schema)


def stateful_apply(
    df: DataFrame,
    keys: Sequence[str],
    batch: str,
    init: Callable[[Key], Any],
    update: Callable[[Any, Rows], Any],
    emit: Callable[[Key, Any, Any], list[dict]],
    schema: T.StructType,
) -> DataFrame:
    """Per-key state across batches of a table, in ``batch`` order.

    ``init(key)`` gives the state of a new key, ``update(state, rows)`` folds a
    chunk of one batch's rows into it, and ``emit(key, batch_id, state)``
    returns the rows to publish after each batch the key appears in.
    """
    if not keys:
        raise ValueError("stateful_apply needs at least one key column")
    ordered = df.repartition(shuffle_partitions(df.sparkSession), *keys).sortWithinPartitions(*keys, batch)
    group_cols = [*keys, batch]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Key | None = None
        current_batch: Any = None
        state: Any = None
        out: list[dict] = []
        for pdf in batches:
            for group, rows in _runs(pdf, group_cols):
                key, batch_id = group[:-1], group[-1]
                if current is None or key != current:
                    if current is not None:
                        out.extend(emit(current, current_batch, state))
                    current, current_batch, state = key, batch_id, init(key)
                elif batch_id != current_batch:
                    out.extend(emit(current, current_batch, state))
                    current_batch = batch_id
                state = update(state, rows)
            if len(out) >= 10_000:
                yield _frame(out, schema)
                out = []
        if current is not None:
            out.extend(emit(current, current_batch, state))
        if out:
            yield _frame(out, schema)

    return ordered.mapInPandas(run, schema)


def stateful_apply_stream(
    stream: DataFrame,
    keys: Sequence[str],
    init: Callable[[Key], Any],
    update: Callable[[Any, Rows], Any],
    emit: Callable[[Key, Any], list[dict]],
    schema: T.StructType,
) -> DataFrame:
    """The streaming form of ``stateful_apply``: state lives in Spark's state
    store (JSON-encoded), and ``emit(key, state)`` runs after each micro-batch
    in which the key received rows."""
    state_schema = T.StructType([T.StructField("state", T.StringType())])

    def run(key: Key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current = json.loads(state.get[0]) if state.exists else init(key)
        for chunk in chunks:
            current = update(current, chunk.to_dict("list"))
        state.update((json.dumps(current),))
        rows = emit(key, current)
        if rows:
            yield _frame(rows, schema)

    return stream.groupBy(*keys).applyInPandasWithState(
        run, schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
