"""The one-to-one join against a direct, row-by-row reading of its rules."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tributary.operators.joins import one_to_one_join
from tributary.plans.contacts import single_contact_join, single_join_conflicts, single_join_expired, three_feed_outcomes, three_feed_single_join
from tributary.sources.tables import read_table


def brute_force(rows, timeout_us):
    """rows: (key, ts_us, source_index, ident); sources 0 and 1."""
    by_key = {}
    for r in rows:
        if r[0] is not None:
            by_key.setdefault(r[0], []).append(r)
    matched, expired, conflicts = [], [], []
    for key, items in by_key.items():
        pending = {}
        for key_, ts, src, ident in sorted(items, key=lambda r: (r[1], r[2])):
            for s in list(pending):
                if ts - pending[s][0] > timeout_us:
                    expired.append(pending.pop(s)[1])
            if src in pending:
                conflicts.append(ident)
            elif (1 - src) in pending:
                matched.append((pending[1 - src][1], ident, ts) if src == 1 else (ident, pending[1 - src][1], ts))
                pending.clear()
            else:
                pending[src] = (ts, ident)
        expired.extend(v[1] for v in pending.values())
    return sorted(matched), sorted(expired), sorted(conflicts)


def test_random_arrivals_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for ident in range(1500):
        key = rng.choice([None] + list(range(40)) + [999] * 20)  # key 999 is hot
        # a unique microsecond offset keeps arrivals of one source at one time in a defined order
        rows.append((key, rng.randint(0, 600) * 1_000_000 + ident, rng.randint(0, 1), ident))
    schema = "k long, ts timestamp, ident long, batch_id long"
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    frames = []
    for src in (0, 1):
        part = [(k, epoch + dt.timedelta(microseconds=t), i, 1) for k, t, s, i in rows if s == src]
        frames.append(spark.createDataFrame(part, schema))
    joined = one_to_one_join({"a": frames[0], "b": frames[1]}, "k", "ts", 30)
    out = joined.withColumn("ts_us", F.unix_micros("ts")).collect()
    matched = sorted((r.a__ident, r.b__ident, r.ts_us) for r in out if r.kind == "matched")
    expired = sorted((r.a__ident if r.source == "a" else r.b__ident) for r in out if r.kind == "expired")
    conflicts = sorted((r.a__ident if r.source == "a" else r.b__ident) for r in out if r.kind == "conflict")
    assert (matched, expired, conflicts) == brute_force(rows, 30_000_000)


def test_contact_outcomes_partition_the_input(spark, sf001):
    contacts = read_table(spark, sf001, "contacts").where(F.col("contact_id").isNotNull()).count()
    traits = read_table(spark, sf001, "contact_traits").where(F.col("contact_id").isNotNull()).count()
    matches = single_contact_join(spark, sf001).count()
    expired = single_join_expired(spark, sf001).count()
    conflicts = single_join_conflicts(spark, sf001).count()
    assert 2 * matches + expired + conflicts == contacts + traits


def test_three_sources_match_only_when_all_have_arrived(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def at(s):
        return epoch + dt.timedelta(seconds=s)

    schema = "k long, ts timestamp, v string, batch_id long"
    a = spark.createDataFrame([(1, at(0), "a1", 1), (2, at(0), "a2", 1), (2, at(5), "a2-again", 1), (3, at(0), "a3", 1)], schema)
    b = spark.createDataFrame([(1, at(10), "b1", 1), (2, at(6), "b2", 1), (3, at(40), "b3", 2)], schema)
    c = spark.createDataFrame([(1, at(20), "c1", 1), (2, at(100), "c2", 3)], schema)
    out = one_to_one_join({"a": a, "b": b, "c": c}, "k", "ts", 30).withColumn("t", F.unix_seconds("ts")).collect()
    matched = [(r.k, r.a__v, r.b__v, r.c__v, r.t) for r in out if r.kind == "matched"]
    assert matched == [(1, "a1", "b1", "c1", 20)]
    conflicts = sorted((r.k, r.source, r.t) for r in out if r.kind == "conflict")
    assert conflicts == [(2, "a", 5)]
    expired = sorted((r.k, r.source, r.t) for r in out if r.kind == "expired")
    # Key 2: a2 and b2 wait for c until c arrives 100 s later, then c2 waits alone.
    # Key 3: a3 expires when b3 arrives 40 s later, then b3 waits alone.
    assert expired == [(2, "a", 0), (2, "b", 6), (2, "c", 100), (3, "a", 0), (3, "b", 40)]


def test_a_busy_key_is_spread_over_tasks(spark):
    arrivals = spark.range(400).select(
        F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 100).alias("ts"), F.col("id").alias("v"), F.lit(1).alias("batch_id")
    )
    later = arrivals.withColumn("ts", F.col("ts") + F.expr("INTERVAL 30 SECONDS"))
    out = one_to_one_join({"a": arrivals, "b": later}, "k", "ts", 30).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.kind, r.a__v, r.b__v) for r in out) == [("matched", i, i) for i in range(400)]
    assert len({r.task for r in out}) > 1


def test_large_batch_ids_stay_exact(spark):
    large = 2**53 + 1
    left = spark.createDataFrame([(large, large, 0.0, 7), (2, large, 0.0, None)], "k long, batch_id long, t double, v long")
    left = left.withColumn("t", F.timestamp_seconds("t"))
    right = left.where("k = 2").select("k", "batch_id", "t", F.lit(large).alias("w"))
    found = {(r.kind, r.k, r.row_batch, r.b__w) for r in one_to_one_join({"a": left, "b": right}, "k", "t", 30).collect()}
    assert found == {("expired", large, large, None), ("matched", 2, None, large)}


def sets_that_expire_together(rows, timeout):
    """rows: (key, time, source, ident) of three sources, in the order of a key's arrivals."""
    matched, expired, conflicts, waiting = [], [], [], {}
    for key, time, source, ident in sorted(rows):
        pending = waiting.setdefault(key, {})
        if pending and time - min(t for t, _ in pending.values()) > timeout:
            expired += [i for _, i in pending.values()]
            pending.clear()
        if source in pending:
            conflicts.append(ident)
            continue
        pending[source] = (time, ident)
        if len(pending) == 3:
            matched.append((*[pending[s][1] for s in range(3)], time))
            pending.clear()
    expired += [i for pending in waiting.values() for _, i in pending.values()]
    return sorted(matched), sorted(expired), sorted(conflicts)


def test_a_set_expires_as_a_whole(spark):
    rng = random.Random(12)
    rows = [(rng.choice([*range(30), *[999] * 20]), rng.randint(0, 900), rng.randint(0, 2), ident) for ident in range(2500)]
    frames = {
        name: spark.createDataFrame([r for r in rows if r[2] == n], "k long, s long, source int, ident long")
        .select("k", F.timestamp_seconds("s").alias("ts"), "ident", F.lit(1).alias("batch_id"))
        for n, name in enumerate("abc")
    }
    out = one_to_one_join(frames, "k", "ts", 30, together=True).withColumn("s", F.unix_seconds("ts")).collect()
    matched = sorted((r.a__ident, r.b__ident, r.c__ident, r.s) for r in out if r.kind == "matched")
    alone = {kind: sorted(r[f"{r.source}__ident"] for r in out if r.kind == kind) for kind in ("expired", "conflict")}
    assert (matched, alone["expired"], alone["conflict"]) == sets_that_expire_together(rows, 30)


def test_three_feed_outcomes_partition_the_input(spark, sf001):
    total = sum(read_table(spark, sf001, name).count() for name in ("contacts", "contact_traits", "contact_places"))
    kinds = {r.kind: r["count"] for r in three_feed_outcomes(spark, sf001).groupBy("kind").count().collect()}
    assert 3 * kinds["matched"] + kinds["expired"] + kinds["conflict"] == total
    matches = three_feed_single_join(spark, sf001)
    assert matches.columns == ["contact_id", "name", "tel", "sex", "age", "city", "country", "matched_at"]
    assert matches.count() == kinds["matched"]
