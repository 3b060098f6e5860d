"""Each user-code job against the built-in expression that does the same."""

from collections import Counter
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.text import token_array, tokenize
from tributary.operators.aggregates import long_sum
from tributary.operators.user import combine, flat_map, stateful_apply
from tributary.plans import user_jobs
from tributary.plans.election import counted_ballots
from tributary.plans.scores import sliding_window_sum
from tributary.plans.text import approx_distinct_words_daily
from tributary.sources.tables import read_table


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_flat_map_equals_tokenize(spark, odd_dir):
    got = user_jobs.user_flat_map(spark, odd_dir)
    feed = read_table(spark, odd_dir, "sentence_feed")
    expected = tokenize(feed, "sentence", "word", "token_no")
    cols = ["msg_id", "sent_at", "sentence", "token_no", "word"]
    assert bag(got, cols) == bag(expected, cols)


def test_flat_map_stores_long_sentences_once(spark, scratch):
    """Made-up sentences of about 12,000 characters: each is repeated 1,500 times, but the files grow with the feed alone."""
    sentence = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1500)), lambda k: F.substring(F.md5(F.concat_ws("-", "id", k)), 1, 7)), " ")
    feed = spark.range(0, 120, 1, 1).select(
        F.col("id").alias("msg_id"), F.lit(0).alias("part"), F.col("id").alias("pos"), F.lit(None).cast("timestamp").alias("sent_at"), sentence.alias("sentence")
    )
    feed.write.parquet(f"{scratch}/sentence_feed.parquet")
    user_jobs.user_flat_map(spark, scratch).write.parquet(f"{scratch}/words")
    assert spark.read.parquet(f"{scratch}/words").count() == 120 * 1500
    size = {name: sum(file.stat().st_size for file in Path(scratch, name).glob("*.parquet")) for name in ("sentence_feed.parquet", "words")}
    assert size["words"] < 4 * size["sentence_feed.parquet"]


def test_flat_map_with_no_output_rows(spark):
    df = spark.createDataFrame([(1,), (2,)], "x long")
    out = flat_map(df, lambda rows: rows.iloc[0:0].assign(y=[]), [])
    assert out.count() == 0


def test_filter_equals_column_expression(spark, odd_dir):
    contacts = read_table(spark, odd_dir, "contacts")
    cleaned = F.regexp_replace(F.regexp_replace("tel", " ", ""), r"^\+86", "")
    expected = contacts.where(cleaned.startswith("186"))
    assert bag(user_jobs.user_filter(spark, odd_dir), contacts.columns) == bag(expected, contacts.columns)


def test_combiner_equals_group_by(spark, odd_dir):
    scores = read_table(spark, odd_dir, "scores")
    expected = scores.groupBy("user_name").agg(
        long_sum("score").alias("total"), F.count(F.lit(1)).alias("n_rows"), F.max("score").alias("max_score")
    )
    cols = ["user_name", "total", "n_rows", "max_score"]
    assert bag(user_jobs.user_combiner(spark, odd_dir), cols) == bag(expected, cols)


def test_combiner_without_keys_returns_zero_on_empty_input(spark):
    empty = spark.createDataFrame([], "score int")
    out = combine(empty, [], user_jobs.score_acc, user_jobs.merge_score_accs, user_jobs.SCORE_ACC,
                  zero={"total": 0, "n_rows": 0, "max_score": None})
    assert [tuple(r) for r in out.collect()] == [(0, 0, None)]


def test_fold_equals_batch_sums_and_last_row(spark, odd_dir):
    scores = read_table(spark, odd_dir, "scores")
    last = Window.partitionBy("batch_id").orderBy(F.col("seq").desc())
    expected = scores.withColumn("_r", F.row_number().over(last)).groupBy("batch_id").agg(
        long_sum("score").alias("total"), F.count(F.lit(1)).alias("n_rows"),
        F.max(F.when(F.col("_r") == 1, F.col("user_name"))).alias("last_user"),
    )
    cols = ["batch_id", "total", "n_rows", "last_user"]
    assert bag(user_jobs.user_fold(spark, odd_dir), cols) == bag(expected, cols)


def test_group_aggregator_equals_counts(spark, odd_dir):
    contacts = read_table(spark, odd_dir, "contacts").where(F.col("name").isNotNull())
    expected = contacts.groupBy("batch_id", "name").agg(F.count(F.lit(1)).alias("n"))
    cols = ["batch_id", "name", "n"]
    assert bag(user_jobs.user_group_aggregator(spark, odd_dir), cols) == bag(expected, cols)


def test_window_function_totals_equal_sliding_sum(spark, odd_dir):
    got = user_jobs.user_window_function(spark, odd_dir)
    cols = ["window_start", "window_end", "total"]
    assert bag(got, cols) == bag(sliding_window_sum(spark, odd_dir), cols)


def test_state_update_equals_running_sums(spark, odd_dir):
    ballots = counted_ballots(read_table(spark, odd_dir, "votes"))
    per_batch = ballots.groupBy("constituency_id", "batch_id").agg(
        F.count_if(F.col("party") == "Azure").alias("a"), F.count_if(F.col("party") == "Crimson").alias("c")
    )
    w = Window.partitionBy("constituency_id").orderBy("batch_id")
    expected = per_batch.select(
        "batch_id", "constituency_id", F.sum("a").over(w).alias("azure"), F.sum("c").over(w).alias("crimson")
    )
    cols = ["batch_id", "constituency_id", "azure", "crimson"]
    assert bag(user_jobs.user_state_update(spark, odd_dir), cols) == bag(expected, cols)


def test_distinct_word_estimates_within_five_percent(spark, sf001):
    feed = read_table(spark, sf001, "sentence_feed")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    exact = {
        r.sent_day: r.n
        for r in feed.select(day.alias("sent_day"), F.explode(token_array("sentence")).alias("w"))
        .groupBy("sent_day").agg(F.count_distinct("w").alias("n")).collect()
    }
    estimates = {r.sent_day: r.approx_words for r in approx_distinct_words_daily(spark, sf001).collect()}
    assert set(estimates) == set(exact)
    for day_, est in estimates.items():
        assert abs(est - exact[day_]) <= 0.05 * exact[day_]


def test_table_function_equals_group_aggregator(spark, odd_dir):
    cols = ["batch_id", "name", "n"]
    found = bag(user_jobs.user_table_function(spark, odd_dir), cols)
    assert found and found == bag(user_jobs.user_group_aggregator(spark, odd_dir), cols)


def test_state_update_gets_plain_lists_for_small_batches(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("b", T.LongType()), T.StructField("total", T.LongType())])
    df = spark.range(6000).selectExpr("id % 2 k", "id div 3 b", "id v")

    def update(total, rows):
        assert all(type(values) is list for values in rows.values())
        return total + sum(rows["v"])

    got = stateful_apply(df, ["k"], "b", lambda _k: 0, update, lambda key, b, total: [{"k": key[0], "b": b, "total": total}], schema)
    totals, expected = Counter(), {}
    for v in range(6000):
        totals[v % 2] += v
        expected[v % 2, v // 3] = totals[v % 2]
    assert bag(got, ["k", "b", "total"]) == Counter((k, b, total) for (k, b), total in expected.items())
