"""Streams against tables: feed files in several micro-batches, stop and
restart from the checkpoint, and expect the table form's result."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tributary.functions.text import tokenize_clean
from tributary.operators.lookups import state_lookup
from tributary.plans.contacts import name_totals_from
from tributary.plans.election import constituency_totals, set_aside
from tributary.plans.scores import score_totals
from tributary.plans.text import token_count_windows, windows_of_messages, word_totals
from tributary.sources.tables import read_table
from tributary.streaming import jobs


def split_feed(data_dir, feed, time_col, folder, parts):
    """Write a feed as ``parts`` files, each holding one range of ``time_col``."""
    table = pq.read_table(os.path.join(data_dir, f"{feed}.parquet"))
    table = table.sort_by([(time_col, "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"{feed}-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(chunk, path)
    return paths


def stage(paths, source):
    """Move prepared files into the watched folder, in order."""
    for p in paths:
        os.replace(p, os.path.join(source, os.path.basename(p)))


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def dirs(scratch):
    made = {k: os.path.join(scratch, k) for k in ("prep", "source", "out", "rejects", "chk")}
    for k in ("prep", "source"):
        os.makedirs(made[k])
    return made


def test_ingest_resumes_without_loss_or_repeats(spark, sf001, dirs):
    files = split_feed(sf001, "sentence_feed", "sent_at", dirs["prep"], 4)
    stage(files[:2], dirs["source"])
    jobs.ingest(spark, dirs["source"], "sentence_feed", dirs["out"], dirs["chk"], max_files_per_trigger=1)
    stage(files[2:], dirs["source"])
    jobs.ingest(spark, dirs["source"], "sentence_feed", dirs["out"], dirs["chk"], max_files_per_trigger=1)
    jobs.ingest(spark, dirs["source"], "sentence_feed", dirs["out"], dirs["chk"], max_files_per_trigger=1)
    cols = ["msg_id", "part", "pos", "sent_at", "sentence"]
    assert rows(spark.read.parquet(dirs["out"]), cols) == rows(read_table(spark, sf001, "sentence_feed"), cols)


def test_word_count_stream_equals_table(spark, sf001, dirs):
    files = split_feed(sf001, "sentence_feed", "sent_at", dirs["prep"], 3)
    stage(files[:1], dirs["source"])
    jobs.word_count_stream(spark, dirs["source"], dirs["out"], dirs["chk"], max_files_per_trigger=1)
    stage(files[1:], dirs["source"])
    jobs.word_count_stream(spark, dirs["source"], dirs["out"], dirs["chk"], max_files_per_trigger=1)
    published = jobs.read_published(spark, dirs["out"], ["word"], ["n"])
    assert rows(published, ["word", "n"]) == rows(word_totals(read_table(spark, sf001, "sentence_feed")), ["word", "n"])


def test_answers_follow_the_published_totals(spark, sf001, dirs, scratch):
    word = word_totals(read_table(spark, sf001, "sentence_feed")).orderBy(F.desc("n"), "word").first()["word"]
    asked = os.path.join(scratch, "requests")
    requests = spark.createDataFrame([(1, f"{word} never-said")], "request_id long, args string").coalesce(1)

    def answer(batch):
        return state_lookup(batch, jobs.read_published(spark, dirs["out"], ["word"], ["n"]), "word", ["n"], sep=" ")

    expected = []
    for k, file in enumerate(split_feed(sf001, "sentence_feed", "sent_at", dirs["prep"], 2)):
        stage([file], dirs["source"])
        jobs.word_count_stream(spark, dirs["source"], dirs["out"], dirs["chk"])
        so_far = word_totals(spark.read.parquet(dirs["source"])).where(F.col("word") == word).first()["n"]
        expected += [(k, word, so_far), (k, "never-said", None)]
        requests.write.mode("append").parquet(asked)
        stream = spark.readStream.schema(requests.schema).parquet(asked)
        jobs.answer_stream(stream, answer, os.path.join(scratch, "answers"), os.path.join(scratch, "asked"))
    assert expected[0][2] < expected[2][2]
    assert rows(spark.read.parquet(os.path.join(scratch, "answers")), ["epoch", "word", "n"]) == Counter(expected)


def test_word_lines_text_folder(spark, sf001, dirs):
    files = split_feed(sf001, "sentence_feed", "sent_at", dirs["prep"], 2)
    stage(files[:1], dirs["source"])
    jobs.word_lines(spark, dirs["source"], dirs["out"], dirs["chk"])
    stage(files[1:], dirs["source"])
    jobs.word_lines(spark, dirs["source"], dirs["out"], dirs["chk"])
    written = Counter(r.value for r in spark.read.text(dirs["out"]).collect())
    feed = read_table(spark, sf001, "sentence_feed")
    expected = Counter(r.word for r in tokenize_clean(feed, "sentence", "word").select("word").collect())
    # A text line cannot hold a line break; no kept word in these tables has one.
    assert written == expected


def test_election_stream_equals_table(spark, sf001, dirs):
    files = split_feed(sf001, "votes", "batch_id", dirs["prep"], 3)
    stage(files[:2], dirs["source"])
    jobs.election_stream(spark, dirs["source"], dirs["out"], dirs["rejects"], dirs["chk"], max_files_per_trigger=1)
    stage(files[2:], dirs["source"])
    jobs.election_stream(spark, dirs["source"], dirs["out"], dirs["rejects"], dirs["chk"], max_files_per_trigger=1)
    published = jobs.read_published(spark, dirs["out"], ["constituency_id"], ["azure", "crimson"])
    votes = read_table(spark, sf001, "votes")
    cols = ["constituency_id", "azure", "crimson"]
    assert rows(published, cols) == rows(constituency_totals(votes), cols)
    assert spark.read.parquet(dirs["rejects"]).count() == set_aside(votes).count()


def test_score_and_name_totals_streams(spark, sf001, dirs, scratch):
    files = split_feed(sf001, "scores", "seq", dirs["prep"], 3)
    stage(files, dirs["source"])
    jobs.score_totals_stream(spark, dirs["source"], dirs["out"], dirs["chk"], max_files_per_trigger=1)
    cols = ["user_name", "total", "n_rows"]
    published = jobs.read_published(spark, dirs["out"], ["user_name"], ["total", "n_rows"])
    assert rows(published, cols) == rows(score_totals(read_table(spark, sf001, "scores")), cols)

    prep, source = os.path.join(scratch, "prep2"), os.path.join(scratch, "source2")
    os.makedirs(prep)
    os.makedirs(source)
    stage(split_feed(sf001, "contacts", "batch_id", prep, 2), source)
    out, chk = os.path.join(scratch, "names"), os.path.join(scratch, "names-chk")
    jobs.name_totals_stream(spark, source, out, chk, max_files_per_trigger=1)
    names = jobs.read_published(spark, out, ["name"], ["n"])
    assert rows(names, ["name", "n"]) == rows(name_totals_from(read_table(spark, sf001, "contacts")), ["name", "n"])


def test_token_windows_survive_restart_and_late_rows(spark, sf001, dirs):
    """Files are cut by arrival position, so later files hold messages sent earlier."""
    files = split_feed(sf001, "sentence_feed", "pos", dirs["prep"], 5)
    stage(files[:2], dirs["source"])
    jobs.message_tokens_stream(spark, dirs["source"], dirs["out"], dirs["chk"], max_files_per_trigger=1)
    stage(files[2:], dirs["source"])
    jobs.message_tokens_stream(spark, dirs["source"], dirs["out"], dirs["chk"], max_files_per_trigger=1)
    cols = ["window_no", "n_tokens", "first_sent_at", "last_sent_at"]
    got = rows(windows_of_messages(jobs.read_message_tokens(spark, dirs["out"]), 1000), cols)
    expected = rows(token_count_windows(read_table(spark, sf001, "sentence_feed"), 1000), cols)
    assert got == expected


def test_restarted_job_counts_once_and_empty_feeds_give_no_rows(spark, sf001, scratch):
    from tributary.plans import election, text

    once = rows(text.word_count(spark, sf001, f"{scratch}/run"), ["word", "n"])
    assert rows(text.word_count(spark, sf001, f"{scratch}/run"), ["word", "n"]) == once
    for name in ("sentence_feed", "votes"):
        read_table(spark, sf001, name).limit(0).coalesce(1).write.parquet(f"{scratch}/none/{name}.parquet")
    for job in (text.word_count, text.routed_sentences, text.durable_token_count_window, election.election):
        assert job(spark, f"{scratch}/none").collect() == []


def test_time_window_streams_equal_tables(spark, sf001, dirs, scratch):
    from tributary.plans.scores import sliding_window_sum
    from tributary.plans.text import token_count_sliding_time

    files = split_feed(sf001, "sentence_feed", "sent_at", dirs["prep"], 3)
    stage(files[:2], dirs["source"])
    jobs.token_count_window_stream(spark, dirs["source"], dirs["out"], dirs["chk"], "6 seconds", "3 seconds", 1)
    stage(files[2:], dirs["source"])
    jobs.token_count_window_stream(spark, dirs["source"], dirs["out"], dirs["chk"], "6 seconds", "3 seconds", 1)
    cols = ["window_start", "window_end", "n_tokens"]
    published = jobs.read_published(spark, dirs["out"], ["window_start", "window_end"], ["n_tokens"])
    assert rows(published, cols) == rows(token_count_sliding_time(spark, sf001), cols)

    prep, source = os.path.join(scratch, "prep2"), os.path.join(scratch, "source2")
    os.makedirs(prep)
    os.makedirs(source)
    # Files cut by seq rather than time, so later files hold late rows.
    stage(split_feed(sf001, "scores", "seq", prep, 3), source)
    out, chk = os.path.join(scratch, "sums"), os.path.join(scratch, "sums-chk")
    jobs.score_window_sum_stream(spark, source, out, chk, "10 seconds", "5 seconds", 1)
    cols = ["window_start", "window_end", "total"]
    published = jobs.read_published(spark, out, ["window_start", "window_end"], ["total"])
    assert rows(published, cols) == rows(sliding_window_sum(spark, sf001), cols)


def test_window_join_stream_equals_table(spark, sf001, scratch):
    from tributary.plans.contacts import windowed_contact_join
    from tributary.sources.tables import read_stream

    sources = {}
    for feed in ("contacts", "contact_traits"):
        prep, source = os.path.join(scratch, f"prep-{feed}"), os.path.join(scratch, f"src-{feed}")
        os.makedirs(prep)
        os.makedirs(source)
        stage(split_feed(sf001, feed, "batch_id", prep, 2), source)
        sources[feed] = source
    left = read_stream(spark, sources["contacts"], "contacts", 1).select("contact_id", "name", "tel", "seen_at")
    right = read_stream(spark, sources["contact_traits"], "contact_traits", 1).select(
        "contact_id", "sex", "age", F.col("seen_at").alias("trait_seen_at")
    )
    out, chk = os.path.join(scratch, "joined"), os.path.join(scratch, "joined-chk")
    jobs.window_join_stream(left, right, ["contact_id"], "seen_at", "trait_seen_at", 20, out, chk)
    cols = ["window_start", "contact_id", "name", "tel", "sex", "age"]
    assert rows(spark.read.parquet(out), cols) == rows(windowed_contact_join(spark, sf001), cols)


def test_hourly_word_counts_stream_equals_table(spark, sf001, dirs):
    from tributary.plans.text import hourly_word_counts

    files = split_feed(sf001, "sentence_feed", "pos", dirs["prep"], 3)
    stage(files, dirs["source"])
    jobs.hourly_word_counts_stream(spark, dirs["source"], dirs["out"], dirs["chk"], 1)
    cols = ["window_start", "window_end", "word", "n"]
    published = jobs.read_published(spark, dirs["out"], ["window_start", "window_end", "word"], ["n"])
    assert rows(published, cols) == rows(hourly_word_counts(spark, sf001), cols)


def test_state_update_stream_keeps_state_across_batches(spark, sf001, dirs):
    from pyspark.sql import types as T

    from tributary.operators.user import stateful_apply_stream
    from tributary.plans.user_jobs import tally_update
    from tributary.sources.tables import read_stream

    files = split_feed(sf001, "votes", "batch_id", dirs["prep"], 3)
    stage(files, dirs["source"])
    stream = read_stream(spark, dirs["source"], "votes", 1).where(
        F.col("party").isin("Azure", "Crimson") & F.col("constituency_id").isNotNull()
    )
    schema = T.StructType([
        T.StructField("constituency_id", T.IntegerType()),
        T.StructField("azure", T.LongType()),
        T.StructField("crimson", T.LongType()),
    ])
    updates = stateful_apply_stream(
        stream, ["constituency_id"], lambda _k: {"azure": 0, "crimson": 0}, tally_update,
        lambda key, state: [{"constituency_id": key[0], **state}], schema,
    )
    query = jobs.publish_updates(updates, dirs["out"], dirs["chk"])
    assert query.exception() is None
    published = jobs.read_published(spark, dirs["out"], ["constituency_id"], ["azure", "crimson"])
    votes = read_table(spark, sf001, "votes").where(
        F.col("party").isin("Azure", "Crimson") & F.col("constituency_id").isNotNull()
    )
    expected = votes.groupBy("constituency_id").agg(
        F.count_if(F.col("party") == "Azure").alias("azure"), F.count_if(F.col("party") == "Crimson").alias("crimson")
    )
    cols = ["constituency_id", "azure", "crimson"]
    assert rows(published, cols) == rows(expected, cols)


def test_running_count_stream_equals_table(spark, sf001, dirs):
    from tributary.operators.state import running_count
    from tributary.sources.tables import read_stream

    files = split_feed(sf001, "scores", "seq", dirs["prep"], 3)
    stage(files, dirs["source"])
    stream = read_stream(spark, dirs["source"], "scores", 1).select("score_id", "seq", "user_name")
    counted = jobs.running_count_stream(stream, ["user_name"], ["seq", "score_id"])
    query = counted.writeStream.format("parquet").option("path", dirs["out"]).option(
        "checkpointLocation", dirs["chk"]
    ).trigger(availableNow=True).start()
    query.awaitTermination()
    table = running_count(read_table(spark, sf001, "scores").select("score_id", "seq", "user_name"),
                          ["user_name"], ["seq", "score_id"])
    cols = ["score_id", "user_name", "running_n"]
    assert rows(spark.read.parquet(dirs["out"]), cols) == rows(table, cols)


def test_hourly_party_votes_stream_equals_table(spark, sf001, dirs):
    from tributary.plans.election import hourly_party_votes

    files = split_feed(sf001, "votes", "batch_id", dirs["prep"], 3)
    stage(files[:2], dirs["source"])
    jobs.hourly_party_votes_stream(spark, dirs["source"], dirs["out"], dirs["chk"], 1)
    stage(files[2:], dirs["source"])
    jobs.hourly_party_votes_stream(spark, dirs["source"], dirs["out"], dirs["chk"], 1)
    cols = ["window_start", "window_end", "party", "n"]
    published = jobs.read_published(spark, dirs["out"], ["window_start", "window_end", "party"], ["n"])
    assert rows(published, cols) == rows(hourly_party_votes(spark, sf001), cols)
