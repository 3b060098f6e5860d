"""Batches committed in order, questions answered in time order, and late rows, however the feeds are cut and repeated."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.operators.commits import BatchOrderError, commit_batches, read_log
from tributary.operators.lookups import totals_at
from tributary.operators.ordering import earlier_max
from tributary.plans import billing, contacts, election, scores, text
from tributary.sources.tables import read_table


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def in_files(df, folder, name, cuts):
    """Write the rows for which each condition holds as one file after the other."""
    for cut in cuts:
        df.where(cut).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def changes(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, word string, added long")


def test_a_batch_delivered_again_changes_nothing(spark, scratch):
    log = f"{scratch}/log"
    first = [(1, "a", 2), (1, "b", 1), (3, "a", 4), (3, None, 1)]
    assert rows_of(commit_batches(log, changes(spark, first), ["word"]).select("batch_id", "word", "total")) == [
        (1, "a", 2), (1, "b", 1), (3, "a", 6), (3, None, 1)
    ]
    before = rows_of(read_log(spark, log))
    # The same batch again, with other content: its stored rows stay.
    assert rows_of(commit_batches(log, changes(spark, [(1, "a", 99), (3, "c", 5)]), ["word"])) == before
    after = commit_batches(log, changes(spark, [*first, (4, "b", 10), (7, "b", 1)]), ["word"])
    assert rows_of(after.where("batch_id > 3").select("batch_id", "word", "total")) == [(4, "b", 11), (7, "b", 12)]
    with pytest.raises(BatchOrderError):
        commit_batches(log, changes(spark, [(5, "a", 1)]), ["word"])


def test_a_repeated_micro_batch_writes_the_same_rows(spark, scratch):
    log = f"{scratch}/log"
    commit_batches(log, changes(spark, [(1, "a", 2)]).drop("word"), epoch=0)
    once = rows_of(commit_batches(log, changes(spark, [(2, "a", 5), (3, "a", 1)]).drop("word"), epoch=1))
    assert once == [(1, 2, 2), (2, 5, 7), (3, 1, 8)]
    assert rows_of(commit_batches(log, changes(spark, [(2, "a", 5), (3, "a", 1)]).drop("word"), epoch=1)) == once


@pytest.mark.parametrize("job", [text.transactional_global_count_job, text.transactional_word_counts, text.word_frequency_histogram])
def test_jobs_repeated_in_their_folder_change_nothing(spark, odd_dir, scratch, job):
    run_dir = f"{scratch}/run"
    first = rows_of(job(spark, odd_dir, run_dir=run_dir))
    assert first and rows_of(job(spark, odd_dir, run_dir=run_dir)) == first


def test_charge_log_of_a_feed_in_several_files(spark, odd_dir, scratch):
    """Batches arrive in three files, and all replays after them."""
    lines = read_table(spark, odd_dir, "charge_lines")
    first = lines.groupBy("batch_id").agg(F.min("attempt").alias("first"))
    lines = lines.join(first, "batch_id").withColumn("replay", F.col("attempt") > F.col("first"))
    low, high = lines.select(F.percentile_approx("batch_id", [0.3, 0.7])).first()[0]
    cuts = [f"not replay and batch_id <= {low}", f"not replay and batch_id > {low} and batch_id <= {high}", f"not replay and batch_id > {high}", "replay"]
    feed = lines.select("line_id", "batch_id", "attempt", "received_at", "line", "replay")
    folder = in_files(feed, scratch, "charge_lines", cuts)
    found = billing.charge_commit_log(spark, folder, max_files_per_trigger=1)
    whole = billing.charge_commit_log(spark, odd_dir)
    assert rows_of(found) == rows_of(whole)
    assert found.where("is_replay").count() > 0
    totals = found.groupBy("batch_id").agg(F.count_distinct("committed", "total").alias("n"))
    assert totals.where("n != 1").isEmpty()
    last = found.agg(F.max_by("total", "batch_id")).first()[0]
    assert last == billing.billing_totals(spark, odd_dir).agg(F.sum("total")).first()[0]


def test_later_changes_never_alter_an_answer(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 3, 2)
    made = [(rng.choice("hhhab"), start + dt.timedelta(seconds=rng.randrange(500)), rng.randrange(-5, 2**62)) for _ in range(3000)]
    asked = [(n, rng.choice(["h", "a", "never", None]), start + dt.timedelta(seconds=rng.randrange(500))) for n in range(200)]
    questions = spark.createDataFrame(asked, "n int, who string, at timestamp")
    for table in (made, made + [("h", start + dt.timedelta(seconds=501), 7)]):
        found = totals_at(questions, spark.createDataFrame(table, "who string, made_at timestamp, value long"), "who", "at", "made_at", "value")
        expected = [(n, who, at, sum(v for w, t, v in made if w == who and t <= at)) for n, who, at in asked]
        assert sorted((r.n, r.who, r.at, int(r.total)) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_earlier_max_matches_a_window(spark, parts):
    rng = random.Random(parts)
    rows = [(rng.choice(["hot", "hot", "a", None]), rng.randrange(400), rng.choice([None, *range(1000)])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    before = Window.partitionBy("k").orderBy("o").rangeBetween(Window.unboundedPreceding, -1)
    assert rows_of(earlier_max(df, ["k"], ["o"], "m", "v", num_partitions=parts)) == rows_of(df.withColumn("m", F.max("v").over(before)))


def test_late_sentences_of_a_feed_in_several_files(spark, odd_dir, scratch):
    feed = read_table(spark, odd_dir, "sentence_feed")
    middle = feed.agg(F.percentile_approx("pos", 0.5)).first()[0]
    folder = in_files(feed, scratch, "sentence_feed", [f"pos <= {middle}", f"pos > {middle}"])
    found = rows_of(text.late_sentences(spark, folder, run_dir=f"{scratch}/run", max_files_per_trigger=1))
    assert found and found == rows_of(text.late_sentences(spark, odd_dir))
    others = spark.read.parquet(f"{scratch}/run/on_time").select(*feed.columns)
    assert sorted([r[:5] for r in found] + rows_of(others), key=str) == rows_of(feed)


def test_hours_of_a_feed_in_several_files(spark, odd_dir, scratch):
    feed = read_table(spark, odd_dir, "sentence_feed")
    edges = feed.agg(F.percentile_approx("pos", [0.25, 0.5, 0.75])).first()[0]
    cuts = [F.col("pos").between(low + 1, high) for low, high in zip([-1, *edges], [*edges, 2**40])]
    folder = in_files(feed, scratch, "sentence_feed", cuts)
    found = text.hourly_token_corrections(spark, folder, run_dir=f"{scratch}/run", max_files_per_trigger=1)
    assert found.where("late > 0").count() > 0
    assert rows_of(found) == rows_of(text.hourly_token_corrections(spark, odd_dir))
    # Only hours that are still open are carried on, and each hour closes once.
    closed = spark.read.parquet(f"{scratch}/run/closed")
    assert closed.count() == closed.select("part", "window_start").distinct().count() > 0
    still_open = spark.read.parquet(f"{scratch}/run/open").groupBy("epoch", "part").count()
    assert still_open.agg(F.max("count")).first()[0] < found.groupBy("part").count().agg(F.min("count")).first()[0]


def test_partners_that_arrive_in_different_files(spark, odd_dir, scratch):
    for name in ("contacts", "contact_traits"):
        feed = read_table(spark, odd_dir, name)
        in_files(feed, scratch, name, [F.col("contact_id") % 3 == n for n in ((2, 0, 1) if name == "contacts" else (0, 1, 2))])
    found = contacts.contact_batch_reconciliation(spark, scratch, max_files_per_trigger=1)
    assert rows_of(found) == rows_of(contacts.contact_batch_reconciliation(spark, odd_dir))
    assert found.where("n_matched + n_late + n_missing != n_contacts").isEmpty()
    joined = contacts.contact_batch_join(spark, odd_dir).groupBy("batch_id").agg(F.count_distinct("contact_id").alias("n"))
    assert rows_of(found.where("n_matched > 0").select("batch_id", "n_matched")) == rows_of(joined)


def test_vote_intake_of_a_feed_in_several_files(spark, odd_dir, scratch):
    votes = read_table(spark, odd_dir, "votes")
    middle = votes.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    # Some ballots of the first file come again in the second and the third.
    cuts = [f"batch_id <= {middle}", f"batch_id > {middle} or ballot_id % 50 = 0", "ballot_id % 100 = 0"]
    folder = in_files(votes, scratch, "votes", cuts)
    found = election.vote_intake(spark, folder, run_dir=f"{scratch}/run", max_files_per_trigger=1)
    assert rows_of(found) == rows_of(election.vote_intake(spark, folder))
    assert found.where("n_accepted + n_rejected + n_copies != n_rows").isEmpty()
    stored = spark.read.parquet(f"{scratch}/run/rows")
    delivered = votes.where(cuts[0]).unionAll(votes.where(cuts[1])).unionAll(votes.where(cuts[2]))
    assert rows_of(stored.select(*votes.columns)) == rows_of(delivered)
    counted = election.election(spark, odd_dir).agg(F.sum(F.col("azure") + F.col("crimson"))).first()[0]
    assert stored.where("sort = 'accepted'").count() == counted
    portions = spark.read.parquet(f"{scratch}/run/portions").orderBy("epoch").collect()
    assert [r.n_rows for r in portions] == [votes.where(cut).count() for cut in cuts]


RESTARTED = {
    text.word_count: ("sentence_feed", "pos"),
    text.resumable_ingest: ("sentence_feed", "pos"),
    text.reliable_word_lines: ("sentence_feed", "pos"),
    text.durable_token_count_window: ("sentence_feed", "pos"),
    text.late_sentences: ("sentence_feed", "pos"),
    text.hourly_token_corrections: ("sentence_feed", "pos"),
    election.election: ("votes", "batch_id"),
    election.vote_intake: ("votes", "batch_id"),
    contacts.name_totals: ("contacts", "batch_id"),
    scores.user_score_totals: ("scores", "seq"),
}


@pytest.mark.parametrize("job", RESTARTED, ids=lambda job: job.__name__)
def test_a_job_goes_on_where_it_stopped(spark, odd_dir, scratch, job):
    """The job runs while only half of the feed is there, and again when the rest has come."""
    name, order = RESTARTED[job]
    feed = read_table(spark, odd_dir, name)
    middle = feed.agg(F.percentile_approx(order, 0.5)).first()[0]
    in_files(feed, scratch, name, [F.col(order) <= middle])
    half = job(spark, scratch, run_dir=f"{scratch}/run").count()
    in_files(feed, scratch, name, [F.col(order) > middle])
    found = rows_of(job(spark, scratch, run_dir=f"{scratch}/run"))
    assert 0 < half and found == rows_of(job(spark, odd_dir))


def test_no_table_is_left_in_the_catalog(spark, odd_dir):
    text.word_frequency_histogram(spark, odd_dir).collect()
    assert [t for d in spark.catalog.listDatabases() for t in spark.catalog.listTables(d.name)] == []
