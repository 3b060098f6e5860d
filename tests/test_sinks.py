# Keys and values below are made up for the tests.
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.aggregates import category_tally
from tributary.sources import sinks


def test_kv_export_flat_and_namespaced(spark):
    state = spark.createDataFrame([("a", 3), ("", 1)], "word string, n long")
    flat = {r.key: (r.namespace, r.value) for r in sinks.kv_export(state, "word", ["n"]).collect()}
    assert flat == {"a": (None, "3"), "": (None, "1")}
    hashed = sinks.kv_export(state, "word", ["n"], namespace="words").collect()
    assert {r.namespace for r in hashed} == {"words"}


def test_kv_export_several_values_as_json_object(spark):
    state = spark.createDataFrame([(7, 3, 1)], "id int, azure long, crimson long")
    value = sinks.kv_export(state, F.col("id"), ["azure", "crimson"]).collect()[0].value
    assert json.loads(value) == {"azure": 3, "crimson": 1}


def test_wide_column_row_keys(spark):
    single = spark.createDataFrame([("ab", "c", 1)], "k1 string, k2 string, n long")
    one = sinks.wide_column_export(single, ["k1"], "f", "q", ["n"]).collect()[0]
    assert (one.row_key, one.family, one.qualifier, one.value) == ("ab", "f", "q", "1")
    two = sinks.wide_column_export(single, ["k1", "k2"], "f", "q", ["n"]).collect()[0]
    assert json.loads(two.row_key) == ["ab", "c"]
    other = spark.createDataFrame([("a", "bc", 1)], "k1 string, k2 string, n long")
    assert sinks.wide_column_export(other, ["k1", "k2"], "f", "q", ["n"]).collect()[0].row_key != two.row_key


def test_write_sorted_keeps_row_key_order(spark, scratch):
    cells = spark.createDataFrame([(w,) for w in ["pear", "apple", "fig", "kiwi"] * 50], "row_key string")
    stored = sinks.write_sorted(cells, f"{scratch}/cells", "row_key")
    files = sorted(stored.inputFiles())
    keys = []
    for f in files:
        keys += [r.row_key for r in spark.read.parquet(f).collect()]
    assert keys == sorted(keys)


def test_kv_multi_get_decodes_and_leaves_absent_null(spark):
    kv = sinks.kv_export(spark.createDataFrame([("a", 3)], "word string, n long"), "word", ["n"])
    requested = spark.createDataFrame([(1, "a"), (2, "zz")], "request_id long, key string")
    got = {r.key: r.n for r in sinks.kv_multi_get(requested, "key", kv, T.LongType(), "n").collect()}
    assert got == {"a": 3, "zz": None}


def test_text_sink_one_value_per_line(spark, scratch):
    df = spark.createDataFrame([("1",), ("one",)], "w string")
    sinks.text_sink(df, "w", f"{scratch}/text")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/text").collect()) == ["1", "one"]


def test_strict_tally_rejects_unknown_categories(spark):
    df = spark.createDataFrame([(1, "Azure"), (1, "Verdant")], "k int, party string")
    with pytest.raises(Exception):
        category_tally(df, ["k"], "party", ["Azure", "Crimson"], strict=True).collect()
    ok = category_tally(df.where(F.col("party") == "Azure"), ["k"], "party", ["Azure", "Crimson"], strict=True)
    assert [tuple(r) for r in ok.collect()] == [(1, 1, 0)]


def test_batch_table_rewrites_only_the_replayed_batch(spark, scratch):
    path = f"{scratch}/per-batch"
    first = spark.createDataFrame([(1, "a", 5), (2, "a", 3)], "batch_id long, key string, value long")
    sinks.write_batch_table(first, path)
    replay = spark.createDataFrame([(2, "a", 4), (2, "b", 1)], "batch_id long, key string, value long")
    sinks.write_batch_table(replay, path)
    sinks.write_batch_table(replay, path)
    got = sorted((r.batch_id, r.key, r.value) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a", 5), (2, "a", 4), (2, "b", 1)]
