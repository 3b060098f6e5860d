"""Answering requests against published totals.

Requests are rows ``(request_id, args)``.  Each operator is a join between the
parsed requests and a totals table; Spark picks broadcast or sort-merge at run
time from the actual sizes (adaptive execution), so neither side is assumed
small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.maps import counts_to_map
from tributary.functions.text import split_like_java
from tributary.operators.ordering import running_total


def request_map(requests: DataFrame, suffix: str = "!!!", col: str = "args", out: str = "reply") -> DataFrame:
    """Reply with the argument followed by ``suffix``; null arguments are skipped."""
    return requests.where(F.col(col).isNotNull()).select("request_id", F.concat(F.col(col), F.lit(suffix)).alias(out))


def request_items(requests: DataFrame, sep: str, item: str, position: str, col: str = "args") -> DataFrame:
    """One row per item of each request's ``sep``-separated argument, with its
    1-based position; null arguments give no items."""
    return requests.select(
        "request_id", F.posexplode(split_like_java(col, sep)).alias("_pos", item)
    ).select("request_id", (F.col("_pos") + 1).cast("int").alias(position), item)


def state_lookup(
    requests: DataFrame, state: DataFrame, key: str, values: Sequence[str], sep: str = ",", item: str | None = None, position: str = "item_no"
) -> DataFrame:
    """One row per listed key with its stored values; unknown keys give null."""
    item = item or key
    items = request_items(requests, sep, item, position)
    return items.join(state.select(F.col(key).alias(item), *values), on=item, how="left").select(
        "request_id", position, item, *values
    )


def state_lookup_present(
    requests: DataFrame, state: DataFrame, key: str, values: Sequence[str], sep: str = " ", item: str | None = None, position: str = "token_no"
) -> DataFrame:
    """The same lookup with unknown keys dropped."""
    item = item or key
    items = request_items(requests, sep, item, position)
    return items.join(state.select(F.col(key).alias(item), *values), on=item, how="inner").select(
        "request_id", position, item, *values
    )


def state_lookup_sum(
    requests: DataFrame, state: DataFrame, key: str, value: str, sep: str = " ", out: str = "total"
) -> DataFrame:
    """Sum of the listed keys' values per request; a key listed twice counts
    twice; no match (or no key at all) gives 0."""
    items = request_items(requests, sep, "_item", "_pos")
    hits = items.join(state.select(F.col(key).alias("_item"), F.col(value).alias("_v")), on="_item", how="inner")
    sums = hits.groupBy("request_id").agg(F.sum("_v").cast("long").alias(out))
    return requests.select("request_id", "args").join(sums, on="request_id", how="left").select(
        "request_id", "args", F.coalesce(F.col(out), F.lit(0).cast("long")).alias(out)
    )


def totals_at(
    asked: DataFrame, changes: DataFrame, key: str, asked_at: str, changed_at: str, value: str, out: str = "total",
    number: str = "decimal(38,0)",
) -> DataFrame:
    """Each row of ``asked`` with its key's total at the time ``asked_at``: the sum of all changes made by then, 0 if none.

    Questions and changes of a key stand in one time order, changes first at
    equal times, and a running total over it answers every question.  A busy
    key is spread over tasks, and a change made after a question never alters
    its answer.  A question without a key or a time gets 0.
    """
    mine = changes.join(asked.select(key).distinct(), key, "left_semi").where(F.col(changed_at).isNotNull())
    made = mine.select(F.col(key).alias("_key"), F.col(changed_at).alias("_at"), F.lit(0).alias("_asks"), F.col(value).cast(number).alias("_value"))
    put = asked.select(
        F.col(key).alias("_key"), F.col(asked_at).alias("_at"), F.lit(1).alias("_asks"), F.struct(*asked.columns).alias("_row")
    )
    ordered = running_total(made.unionByName(put, allowMissingColumns=True), ["_key"], ["_at", "_asks"], "_total", "_value", number=number)
    return ordered.where("_asks = 1").select("_row.*", F.col("_total").alias(out))


INT_PATTERN = r"^-?[0-9]+\z"


def state_lookup_default(
    requests: DataFrame, state: DataFrame, key: str, counters: dict[str, str], out: str = "votes"
) -> DataFrame:
    """Read ``args`` as an integer id and return its counters as a map; an id
    without totals gives zeros.  Arguments that are not a plain 32-bit integer
    give no row."""
    parsed = requests.where(F.col("args").rlike(INT_PATTERN)).select(
        "request_id", F.col("args").try_cast("int").alias(key)
    ).where(F.col(key).isNotNull())
    joined = parsed.join(state, on=key, how="left")
    return joined.select("request_id", key, counts_to_map(counters).alias(out))


def leader_tally(state: DataFrame, a: str, b: str, out_a: str, out_b: str) -> DataFrame:
    """How many keys each of two counters leads; a tie goes to ``b``.
    Always one row."""
    return state.agg(
        F.count_if(F.col(a) > F.col(b)).cast("long").alias(out_a),
        F.count_if(F.col(a) <= F.col(b)).cast("long").alias(out_b),
    )
