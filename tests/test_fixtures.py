"""Small hand-built inputs with results worked out by hand.

Names, phone numbers and votes below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tributary.functions.parsing import parse_key_value
from tributary.functions.text import token_array
from tributary.operators.aggregates import batch_count, batch_group_sum, batch_sum, category_tally
from tributary.operators.batching import batch_slice, partitioned_batch_slice
from tributary.operators.joins import batch_join, one_to_one_join, window_join
from tributary.operators.lookups import leader_tally, state_lookup, state_lookup_default, state_lookup_sum
from tributary.operators.state import (
    accumulate,
    bucket_deltas,
    bucket_histogram,
    persistent_count,
    replay_safe_totals,
    transactional_global_count,
    transactional_keyed_count,
)
from tributary.operators.transforms import filter_prefix, merge, recode, split_by
from tributary.operators.windows import (
    sliding_count_window,
    sliding_time_window,
    tumbling_count_window,
    tumbling_time_window,
)
from tributary.plans.text import word_totals

PETS = ["my dog has fleas", "i like cold beverages", "the dog ate my homework", "don't have a cow man",
        "i don't think i like fleas"]
SAYINGS = ["the cow jumped over the moon", "the man went to the store and bought some candy",
           "four score and seven years ago", "how many apples can you eat", "to be or not to be the person"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts(seconds: int) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def _sentences(spark, rows):
    return spark.createDataFrame([(i, s) for i, s in enumerate(rows)], "seq long, sentence string")


def test_pets_word_count(spark):
    counts = {r.word: r.n for r in word_totals(_sentences(spark, PETS)).collect()}
    assert sum(counts.values()) == 24 and len(counts) == 17
    assert counts["i"] == 3
    assert all(counts[w] == 2 for w in ["my", "dog", "fleas", "like", "don't"])


def test_sayings_batches_and_lookup_sum(spark):
    df = _sentences(spark, SAYINGS)
    counts = {r.word: r.n for r in word_totals(df).collect()}
    assert sum(counts.values()) == 36 and len(counts) == 28
    assert (counts["the"], counts["to"], counts["and"], counts["be"]) == (5, 3, 2, 2)
    batched = batch_slice(df, ["seq"], 3)
    tokens = batched.select("batch_id", F.explode(token_array("sentence")).alias("w"))
    per_batch = {r.batch_id: r.n for r in batch_count(tokens).collect()}
    assert per_batch == {1: 22, 2: 14}
    requests = spark.createDataFrame([(1, "cat the man four")], "request_id long, args string")
    state = word_totals(df)
    assert state_lookup_sum(requests, state, "word", "n").collect()[0].total == 7


def test_scores_group_sum_and_batch_sum(spark):
    rows = [("name1", 4), ("name2", 3), ("name1", 5), ("name3", 5), ("name1", 2), ("name2", 7), ("name3", 8),
            ("name4", 2), ("name5", 3), ("name4", 1), ("name5", 4)]
    df = spark.createDataFrame([(1, u, s) for u, s in rows], "batch_id long, user string, score int")
    sums = {r.user: r.total for r in batch_group_sum(df, ["user"], "score").collect()}
    assert sums == {"name1": 11, "name2": 10, "name3": 13, "name4": 3, "name5": 7}
    assert batch_sum(df, "score").collect()[0].total == 44


def test_johns_in_batches_of_three(spark):
    scores = [4, 7, 8, 9, 7, 11, 5]
    df = spark.createDataFrame([(i, f"john{i + 1}", s) for i, s in enumerate(scores)], "seq long, user string, score int")
    batched = batch_slice(df, ["seq"], 3)
    assert sorted((r.batch_id, r.n) for r in batch_count(batched).collect()) == [(1, 3), (2, 3), (3, 1)]
    assert sorted((r.batch_id, r.total) for r in batch_sum(batched, "score").collect()) == [(1, 19), (2, 27), (3, 5)]


def test_sexes_split_and_merge(spark):
    df = spark.createDataFrame([("Boy", "1"), ("Boy", "2"), ("Girl", "3"), ("Girl", "4"), ("boy", "5"), (None, "6")],
                               "sex string, num string")
    recoded = recode(df, "sex", {"Boy": "male", "Girl": "female"}).withColumnRenamed("num", "id")
    branches = split_by(recoded, "sex", ["male", "female"])
    got = sorted((r.id, r.sex) for r in merge(branches["male"], branches["female"]).collect())
    assert got == [("1", "male"), ("2", "male"), ("3", "female"), ("4", "female")]


def test_staff_name_totals_across_batches(spark):
    names = ["jason", "john", "joe", "nancy", "lucy", "ken", "hawk", "rocky", "chris", "jason", "leo"]
    df = batch_slice(spark.createDataFrame(list(enumerate(names)), "seq long, name string"), ["seq"], 5)
    state = None
    for b in (1, 2, 3):
        partial = df.where(F.col("batch_id") == b).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
        state = accumulate(state, partial, ["name"], ["n"])
    totals = {r.name: r.n for r in state.collect()}
    assert totals.pop("jason") == 2 and set(totals.values()) == {1} and len(totals) == 9


def test_charges_separator_is_a_parameter(spark):
    lines = ["189111    3", "135111    7", "189111    2", "158111    5", "159111    6", "159111    3", "158111    5"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    spaced = parse_key_value(df, "line", sep="    ", key="tel")
    totals = {r.tel: r.total for r in spaced.groupBy("tel").agg(F.sum("amount").alias("total")).collect()}
    assert totals == {"189111": 5, "135111": 7, "158111": 10, "159111": 9}
    tabbed = parse_key_value(df, "line", keep_invalid=True)
    assert tabbed.where(~F.col("valid")).count() == 7


def test_votes_leads_and_default_lookup(spark):
    votes = [(0, "Azure")] * 3 + [(0, "Crimson")] + [(1, "Azure")] + [(1, "Crimson")] * 2 + [(2, "Azure")] * 2 + [(2, "Crimson")] * 2
    df = spark.createDataFrame(votes, "constituency_id int, party string")
    totals = category_tally(df, ["constituency_id"], "party", ["Azure", "Crimson"], ["azure", "crimson"])
    leads = leader_tally(totals, "azure", "crimson", "a", "c").collect()[0]
    assert (leads.a, leads.c) == (1, 2)
    requests = spark.createDataFrame([(1, "1"), (2, "99"), (3, " 1"), (4, None)], "request_id long, args string")
    got = {r.request_id: dict(r.votes) for r in state_lookup_default(
        requests, totals, "constituency_id", {"Azure": "azure", "Crimson": "crimson"}).collect()}
    assert got == {1: {"Azure": 1, "Crimson": 2}, 2: {"Azure": 0, "Crimson": 0}}


def test_country_lookup_gives_null_for_unknown(spark):
    state = spark.createDataFrame([("India", 3), ("China", 1)], "country string, n long")
    requests = spark.createDataFrame([(1, "Japan,India,Europe,China")], "request_id long, args string")
    got = [(r.country, r.n) for r in state_lookup(requests, state, "country", ["n"]).orderBy("item_no").collect()]
    assert got == [("Japan", None), ("India", 3), ("Europe", None), ("China", 1)]


def test_one_to_one_gender_age(spark):
    genders = spark.createDataFrame([(i, "male" if i % 2 == 0 else "female", ts(i), 1) for i in range(10)],
                                    "id int, gender string, ts timestamp, batch_id long")
    ages = spark.createDataFrame([(i, i + 20, ts(10 + (9 - i)), 1) for i in range(10)],
                                 "id int, age int, ts timestamp, batch_id long")
    out = one_to_one_join({"g": genders, "a": ages}, "id", "ts", 30)
    got = sorted((r.g__gender, r.a__age) for r in out.where(F.col("kind") == "matched").collect())
    assert len(got) == 10 and ("male", 20) in got and ("female", 29) in got


def test_window_join_timed_pairs(spark):
    left = spark.createDataFrame([(i, "g", ts(i)) for i in range(100)], "id1 int, gender string, t1 timestamp")
    right = spark.createDataFrame([(i, i + 1, ts(i)) for i in range(100)], "id1 int, age int, t2 timestamp")
    joined = window_join(left, right, ["id1"], "t1", "t2", 20)
    assert joined.count() == 100 and joined.select("window_start").distinct().count() == 5
    late = right.withColumn("t2", F.col("t2") + F.expr("INTERVAL 1 SECOND"))
    assert window_join(left, late, ["id1"], "t1", "t2", 20).count() == 95


def test_contacts_batch_join_and_prefix(spark):
    people = [("Jack", 1, "186107"), ("Tome", 2, "1514697"), ("Lay", 3, "186745"), ("Lucy", 4, "1396478")]
    sexes = [("Boy", 1), ("Boy", 2), ("Girl", 3), ("Girl", 4)]
    left = batch_slice(spark.createDataFrame([(i, n, k, t) for i, (n, k, t) in enumerate(people)],
                                             "seq long, name string, id long, tel string"), ["seq"], 3).drop("seq")
    right = batch_slice(spark.createDataFrame([(i, s, k) for i, (s, k) in enumerate(sexes)],
                                              "seq long, sex string, id long"), ["seq"], 3).drop("seq")
    joined = batch_join(left, right, ["id"])
    assert joined.count() == 4
    kept = sorted(tuple(r) for r in filter_prefix(joined, "tel", "186").select("id", "name", "tel", "sex").collect())
    assert kept == [(1, "Jack", "186107", "Boy"), (3, "Lay", "186745", "Girl")]


def _counter(spark):
    return spark.createDataFrame([(v, v, ts(2 * v)) for v in range(10)], "value int, seq long, ts timestamp")


def test_time_windows_on_counter(spark):
    df = _counter(spark)
    sliding = sliding_time_window(df, "ts", "10 seconds", "5 seconds", [F.sum("value").alias("s")])
    got = [r.s for r in sliding.orderBy("window_start").collect()]
    assert got == [3, 10, 25, 35, 17]
    tumbling = tumbling_time_window(df, "ts", "10 seconds", [F.sum("value").alias("s")])
    assert [r.s for r in tumbling.orderBy("window_start").collect()] == [10, 35]


def test_count_windows_on_counter(spark):
    df = _counter(spark)
    assert [r.total for r in tumbling_count_window(df, ["seq"], 4, "value").orderBy("window_no").collect()] == [6, 22]
    got = [r.total for r in sliding_count_window(df, ["seq"], 6, 2, "value").orderBy("window_no").collect()]
    assert got == [1, 6, 15, 27, 39]


def test_global_words_transactional_count(spark):
    rows = [((i - 1) // 8, (i - 1) % 8, f"{i:02d}s") for i in range(1, 25)]
    df = partitioned_batch_slice(spark.createDataFrame(rows, "part int, pos int, word string"), "part", ["pos"], 3)
    got = sorted((r.batch_id, r.n, r.total) for r in transactional_global_count(df).collect())
    assert got == [(1, 9, 9), (2, 9, 18), (3, 6, 24)]


ANIMALS = {
    0: ["cat", "dog", "chicken", "cat", "dog", "apple"],
    1: ["cat", "dog", "apple", "banana"],
    2: ["cat"] * 5 + ["dog"] * 4,
}


def test_animals_counts_and_histograms(spark):
    rows = [(p, i, w) for p, words in ANIMALS.items() for i, w in enumerate(words)]
    batched = partitioned_batch_slice(spark.createDataFrame(rows, "part int, pos int, word string"), "part", ["pos"], 3)
    changes = transactional_keyed_count(batched, ["word"])
    got = {(r.batch_id, r.word): (r.cum_count, r.prev_count) for r in changes.collect()}
    assert got == {
        (1, "cat"): (5, None), (1, "dog"): (2, None), (1, "chicken"): (1, None), (1, "apple"): (1, None),
        (2, "cat"): (8, 5), (2, "dog"): (4, 2), (2, "apple"): (2, 1), (2, "banana"): (1, None),
        (3, "dog"): (7, 4),
    }
    wide = {(r.batch_id, r.bucket): r.n_words for r in bucket_histogram(bucket_deltas(changes, ["word"], 10)).collect()}
    assert wide == {(1, 0): 4, (2, 0): 5}
    narrow = {(r.batch_id, r.bucket): r.n_words for r in bucket_histogram(bucket_deltas(changes, ["word"], 3)).collect()}
    assert narrow == {(1, 0): 3, (1, 1): 1, (2, 0): 3, (2, 1): 1, (2, 2): 1, (3, 1): 0, (3, 2): 2}


def test_alternating_batches_persistent_count(spark):
    rows = [(b, w) for b in range(4) for w in (["apple", "ball", "cat", "dog"] if b % 2 == 0 else ["a", "b", "c", "d"])]
    counts = {r.word: r.n for r in persistent_count(spark.createDataFrame(rows, "batch_id long, word string"), ["word"]).collect()}
    assert counts == {w: 2 for w in ["apple", "ball", "cat", "dog", "a", "b", "c", "d"]}


def test_replay_modes(spark):
    log = spark.createDataFrame([(1, 1, "k", 5), (2, 1, "k", 3), (2, 2, "k", 4)],
                                "batch_id long, attempt int, key string, value long")
    assert replay_safe_totals(log, ["key"], "value", "non_transactional").collect()[0].total == 12
    tx = replay_safe_totals(log, ["key"], "value", "transactional").collect()[0]
    assert (tx.total, tx.txid) == (8, 2)
    op = replay_safe_totals(log, ["key"], "value", "opaque").collect()[0]
    assert (op.total, op.txid, op.prev_total) == (9, 2, 5)


def test_attempt_is_chosen_among_all_lines(spark):
    from tributary.plans.billing import charge_totals

    # Made-up lines. Batch 1: attempt 1 holds only a bad line, attempt 2 a good one; the first attempt decides.
    lines = spark.createDataFrame(
        [(1, 1, 1, "186    5"), (1, 1, 2, "186\t7"), (2, 2, 1, "186\t3")],
        "line_id long, batch_id long, attempt int, line string",
    )
    tx = {r.tel: (r.total, r.txid) for r in charge_totals(lines, "transactional").collect()}
    assert tx == {"186": (3, 2)}
    op = {r.tel: (r.total, r.txid, r.prev_total) for r in charge_totals(lines, "opaque").collect()}
    assert op == {"186": (10, 2, 7)}
