import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.operators.ordering import running_total


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        r = rng.random()
        key = "hot" if r < 0.35 else (None if r < 0.4 else f"k{rng.randint(0, 300)}")
        value = None if rng.random() < 0.1 else rng.randint(-50, 2**31 - 1)
        rows.append((key, i // 3, i % 3, value))
    return spark.createDataFrame(rows, "k string, o long, o2 int, v int")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_keyed_running_sum_matches_window(spark, skewed, parts):
    got = running_total(skewed, ["k"], ["o", "o2"], "rt", "v", num_partitions=parts)
    w = Window.partitionBy("k").orderBy("o", "o2")
    exp = skewed.withColumn("rt", F.sum(F.coalesce(F.col("v").cast("long"), F.lit(0))).over(w))
    assert got.exceptAll(exp).count() == 0
    assert exp.exceptAll(got).count() == 0


def test_global_row_number_matches_window(spark, skewed):
    got = running_total(skewed, [], ["o", "o2"], "rn", num_partitions=5)
    exp = skewed.withColumn("rn", F.row_number().over(Window.orderBy("o", "o2")).cast("long"))
    assert got.exceptAll(exp).count() == 0


def test_hot_key_spreads_over_partitions(spark, skewed):
    staged = skewed.repartitionByRange(8, "k", "o", "o2").withColumn("p", F.spark_partition_id())
    hot_parts = staged.where(F.col("k") == "hot").select("p").distinct().count()
    assert hot_parts > 1


def test_empty_input(spark):
    empty = spark.createDataFrame([], "k string, o long, v int")
    assert running_total(empty, ["k"], ["o"], "rt", "v").count() == 0
