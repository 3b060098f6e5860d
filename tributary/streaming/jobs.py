"""Restartable streaming jobs over file feeds."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tributary.functions.text import token_array, token_count, tokenize_clean
from tributary.operators.aggregates import long_sum
from tributary.operators.ordering import earlier_max, row_rank
from tributary.operators.windows import window_start
from tributary.sources.tables import read_if_written, read_stream


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def each_batch(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Call ``write(rows, epoch)`` for every micro-batch; one repeated after a failure comes with the same epoch."""
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def _with_newest(rows: DataFrame, epoch: int, keys: Sequence[str], order: Sequence[str], ts: str, path: str, newest: str) -> DataFrame:
    """Add ``newest``, the latest ``ts`` of the key's rows before each row, over this and all earlier micro-batches.

    Between micro-batches only each key's latest time is kept, below ``path``.
    """
    spark = rows.sparkSession
    rows.groupBy(*keys).agg(F.max(ts).alias(ts)).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
    before = spark.read.parquet(path).where(F.col("epoch") < epoch)
    before = before.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(ts).alias("_carried"))
    placed = earlier_max(rows, keys, order, "_before", ts)
    placed = placed.join(before, [placed[k].eqNullSafe(before[f"_{k}"]) for k in keys], "left")
    return placed.select(*rows.columns, F.greatest("_before", "_carried").alias(newest))


def late_rows_stream(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, delay_seconds: int, newest: str, out_path: str,
    checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Part a stream into rows that come too late and all others, so that none is lost.

    A row is late when an earlier row of its key, by ``order``, has a time more
    than the delay after its own.  Late rows go to ``late`` below ``out_path``,
    with the latest time before them as ``newest``; all others go to ``on_time``.

    Rows must arrive in order across micro-batches; within one they may stand in
    any order.  A micro-batch that is repeated replaces its own rows.
    """
    def write(rows: DataFrame, epoch: int) -> None:
        placed = _with_newest(rows, epoch, keys, order, ts, f"{out_path}/newest", newest)
        late = F.coalesce(F.unix_micros(newest) - F.unix_micros(ts) > delay_seconds * 1_000_000, F.lit(False))
        placed.where(late).write.mode("overwrite").parquet(f"{out_path}/late/epoch={epoch}")
        placed.where(~late).drop(newest).write.mode("overwrite").parquet(f"{out_path}/on_time/epoch={epoch}")

    return each_batch(stream, write, checkpoint, available_now)


def closing_windows_stream(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, seconds: int, delay_seconds: int, value: str, out_path: str,
    checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Sum ``value`` per key and time window; publish each window once it closes, and correct it when late rows come.

    A window closes when a row of its key has a time the delay or more after the
    window's end.  Its sum then goes to ``closed`` below ``out_path`` and leaves
    the job: only ``open`` windows are carried to the next micro-batch, so what
    the job holds does not grow with the stream.  Rows that come later go to
    ``corrections``.  ``read_windows`` puts the three together.

    Rows must arrive in order across micro-batches.  A micro-batch that is
    repeated replaces its own rows.
    """
    spark = stream.sparkSession
    schema = f"{', '.join(f'{k} {stream.schema[k].dataType.simpleString()}' for k in keys)}, window_start timestamp, total long"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out_path}/open/epoch=-1")
    due = F.unix_micros("window_start") + (seconds + delay_seconds) * 1_000_000

    def write(rows: DataFrame, epoch: int) -> None:
        placed = _with_newest(rows, epoch, keys, order, ts, f"{out_path}/newest", "_newest")
        late = F.coalesce(F.unix_micros("_newest") >= due, F.lit(False))
        sums = placed.withColumn("window_start", window_start(ts, seconds)).groupBy(*keys, "window_start", late.alias("_late")).agg(
            F.sum(value).cast("long").alias("total")
        ).where("total is not null").persist()
        sums.where("_late").drop("_late").write.mode("overwrite").parquet(f"{out_path}/corrections/epoch={epoch}")
        carried = spark.read.schema(schema).parquet(f"{out_path}/open/epoch={epoch - 1}")
        windows = carried.unionByName(sums.where("not _late").drop("_late")).groupBy(*keys, "window_start").agg(F.sum("total").alias("total"))
        now = spark.read.parquet(f"{out_path}/newest").where(F.col("epoch") <= epoch)
        now = now.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(ts).alias("_newest"))
        windows = windows.join(now, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
        for name, which in (("closed", late), ("open", ~late)):
            windows.where(which).select(*keys, "window_start", "total").write.mode("overwrite").parquet(f"{out_path}/{name}/epoch={epoch}")
        sums.unpersist()

    return each_batch(stream, write, checkpoint, available_now)


def read_windows(spark: SparkSession, out_path: str, keys: Sequence[str]) -> DataFrame:
    """The windows of ``closing_windows_stream``: per key and ``window_start`` what was ``published`` and what came ``late``."""
    closed, corrections, still_open = (spark.read.parquet(f"{out_path}/{name}") for name in ("closed", "corrections", "open"))
    last = still_open.agg(F.max("epoch")).first()[0]
    on_time = closed.unionByName(still_open.where(F.col("epoch") == last)).withColumn("_late", F.lit(False))
    rows = on_time.unionByName(corrections.withColumn("_late", F.lit(True)))
    zero = F.lit(0).cast("long")
    return rows.groupBy(*keys, "window_start").agg(
        F.coalesce(F.sum(F.when(~F.col("_late"), F.col("total"))), zero).alias("published"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("total"))), zero).alias("late"),
    )


def batch_partners_stream(
    left: DataFrame, right: DataFrame, key: str, out_path: str, checkpoint: str, batch: str = "batch_id", available_now: bool = True
) -> StreamingQuery:
    """Join two streams batch by batch: publish per key the batches in which it stood in either stream.

    Both streams meet in the state store under their key, so it does not matter
    which brings a partner first, or how much later.  Repeated rows count once;
    rows without a key or a batch have no partner and are left out.
    """
    sides = [df.select(key, batch, F.lit(number).alias("_side")) for number, df in enumerate((left, right))]
    rows = sides[0].unionByName(sides[1]).where(F.col(key).isNotNull() & F.col(batch).isNotNull())
    partners = rows.groupBy(key).agg(*[
        F.collect_set(F.when(F.col("_side") == number, F.col(batch))).alias(name) for number, name in enumerate(("left_batches", "right_batches"))
    ])
    return publish_updates(partners, out_path, checkpoint, available_now)


def sorted_intake_stream(
    stream: DataFrame, key: str, accepted: Column, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Read a stream once and sort its rows into three tables: ``accepted``, ``rejected`` and ``copies``.

    The first row of a key counts, by ``accepted``; all others are copies.  Each
    micro-batch is sorted once, stored, and the tables are folders of that one
    write: ``sort=<name>`` below ``rows/epoch=N``.  Keys of earlier
    micro-batches are looked up in what is stored.  ``portions`` has the number
    of rows of each micro-batch, counted while they are written.  A micro-batch
    that is repeated replaces its own rows.
    """
    def write(rows: DataFrame, epoch: int) -> None:
        spark = rows.sparkSession
        ranked = row_rank(rows, [key], [c for c in rows.columns if c != key], "_rank")
        known = F.lit(False)
        stored = read_if_written(spark, f"{out_path}/rows")
        if stored is not None:
            seen = stored.where(F.col("epoch") < epoch).where(F.col("sort") != "copies").select(F.col(key).alias("_seen"), F.lit(True).alias("_known"))
            ranked = ranked.join(seen, ranked[key].eqNullSafe(seen["_seen"]), "left")
            known = F.coalesce("_known", F.lit(False))
        sort = F.when((F.col("_rank") > 1) | known, "copies").when(F.coalesce(accepted, F.lit(False)), "accepted").otherwise("rejected")
        counted = Observation()
        ranked.select(*rows.columns, sort.alias("sort")).observe(counted, F.count(F.lit(1)).alias("n_rows")).write.mode(
            "overwrite"
        ).partitionBy("sort").parquet(f"{out_path}/rows/epoch={epoch}")
        portion = spark.createDataFrame([(counted.get["n_rows"],)], "n_rows long")
        portion.write.mode("overwrite").parquet(f"{out_path}/portions/epoch={epoch}")

    return each_batch(stream, write, checkpoint, available_now)


def ingest(
    spark: SparkSession,
    source: str,
    feed: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Copy a feed's files into a Parquet table, exactly once across restarts.

    The file sink commits each micro-batch in its log; readers of
    ``table_path`` see committed files only, and a restart from
    ``checkpoint`` neither skips nor repeats input files.
    """
    stream = read_stream(spark, source, feed, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def word_lines(
    spark: SparkSession,
    source: str,
    text_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write the trimmed words of the sentence feed, one per line, to a text folder.

    Unfinished input is delivered again after a restart; the file sink's log
    keeps a re-run micro-batch from appearing twice.
    """
    stream = read_stream(spark, source, "sentence_feed", max_files_per_trigger)
    words = tokenize_clean(stream.select("sentence"), "sentence", "word").select("word")
    writer = words.writeStream.format("text").option("path", text_path).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def publish_updates(aggregated: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish a streaming aggregation: each micro-batch writes the rows it
    changed into ``epoch=<id>`` below ``out_path``.

    A replayed micro-batch overwrites only its own folder, so the published
    table is the same however often the job was restarted.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={epoch_id}")

    # An empty file with the columns: a table without any total can be read too.
    spark = aggregated.sparkSession
    spark.createDataFrame([], aggregated.schema).coalesce(1).write.mode("overwrite").parquet(f"{out_path}/epoch=-1")
    writer = aggregated.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_published(spark: SparkSession, out_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current totals of a table written by ``publish_updates``: per key,
    the values of the latest micro-batch that changed it."""
    latest = spark.read.parquet(out_path).groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def answer_stream(
    requests: DataFrame, answer: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Answer streamed requests while the totals they ask for keep changing.

    ``answer(requests)`` runs for every micro-batch.  When it looks the
    requests up in ``read_published``, each gets the totals published by then.
    A replayed micro-batch overwrites only its own answers.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        answer(batch).write.mode("overwrite").parquet(f"{out_path}/epoch={epoch_id}")

    return _run(requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def word_count_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running word totals of the sentence feed, kept in the state store and
    published per micro-batch."""
    stream = read_stream(spark, source, "sentence_feed", max_files_per_trigger)
    totals = stream.select(F.explode(token_array("sentence")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return publish_updates(totals, out_path, checkpoint, available_now)


def score_totals_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running score total and row count per user name."""
    stream = read_stream(spark, source, "scores", max_files_per_trigger)
    totals = stream.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        long_sum("score").alias("total"), F.count(F.lit(1)).alias("n_rows")
    )
    return publish_updates(totals, out_path, checkpoint, available_now)


def name_totals_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running occurrences per contact name."""
    stream = read_stream(spark, source, "contacts", max_files_per_trigger)
    totals = stream.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return publish_updates(totals, out_path, checkpoint, available_now)


def election_stream(
    spark: SparkSession, source: str, out_path: str, rejects_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Per-constituency party totals from a ballot stream, plus a quarantine
    of ballots that cannot be counted.

    Ballot ids are de-duplicated in the state store, which therefore holds
    every counted ballot id.
    """
    stream = read_stream(spark, source, "votes", max_files_per_trigger)
    countable = F.col("party").isin("Azure", "Crimson") & F.col("constituency_id").isNotNull()
    rejects = stream.where(~F.coalesce(countable, F.lit(False)))
    rejects_writer = (
        rejects.writeStream.format("parquet").option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint}/rejects")
    )
    rejects_query = _run(rejects_writer, available_now)
    counted = stream.where(countable).dropDuplicates(["ballot_id"])
    totals = counted.groupBy("constituency_id").agg(
        F.count_if(F.col("party") == "Azure").alias("azure"), F.count_if(F.col("party") == "Crimson").alias("crimson")
    )
    published = publish_updates(totals, out_path, f"{checkpoint}/totals", available_now)
    return published, rejects_query


MESSAGE_TOKENS = "msg_id long, sent_at timestamp, tokens long, epoch long"


def message_tokens_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the number of tokens of every message of a sentence stream.

    Messages may arrive in any order: windows over them are numbered when the
    table is read, so a late message moves those after it.  Each micro-batch
    has its own ``epoch`` folder, which a replay writes anew.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("msg_id", "sent_at", token_count("sentence").cast("long").alias("tokens")).where("tokens > 0")
        rows.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(out_path)

    stream = read_stream(spark, source, "sentence_feed", max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def read_message_tokens(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_TOKENS).parquet(out_path).drop("epoch")


def windowed_aggregate_stream(
    stream: DataFrame,
    ts: str,
    size: str,
    slide: str | None,
    aggs: Sequence,
    out_path: str,
    checkpoint: str,
    keys: Sequence[str] = (),
    available_now: bool = True,
) -> StreamingQuery:
    """Aggregates per time window (and ``keys``) of a stream, published per
    micro-batch.

    No row is ever dropped for lateness: every window stays in the state store
    and a late row updates its window when it arrives.
    """
    window = F.window(ts, size, slide) if slide else F.window(ts, size)
    grouped = stream.groupBy(window.alias("window"), *keys).agg(*aggs)
    flat = grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *[c for c in grouped.columns if c != "window"],
    )
    return publish_updates(flat, out_path, checkpoint, available_now)


def token_count_window_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, size: str, slide: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Tokens sent per time window of the sentence stream."""
    stream = read_stream(spark, source, "sentence_feed", max_files_per_trigger)
    rows = stream.select("sent_at", token_count("sentence").alias("_t")).where(F.col("_t") > 0)
    return windowed_aggregate_stream(
        rows, "sent_at", size, slide, [F.sum("_t").cast("long").alias("n_tokens")], out_path, checkpoint,
        available_now=available_now,
    )


def hourly_word_counts_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Occurrences of each word per hour of sending time, from the sentence stream."""
    stream = read_stream(spark, source, "sentence_feed", max_files_per_trigger)
    words = stream.select("sent_at", F.explode(token_array("sentence")).alias("word"))
    return windowed_aggregate_stream(
        words, "sent_at", "1 hour", None, [F.count(F.lit(1)).alias("n")], out_path, checkpoint, keys=["word"],
        available_now=available_now,
    )


def hourly_party_votes_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Counted ballots per party and hour of casting, from the ballot stream.

    Ballot ids are de-duplicated in the state store; no ballot is dropped for
    arriving late.
    """
    stream = read_stream(spark, source, "votes", max_files_per_trigger)
    counted = stream.where(
        F.col("party").isin("Azure", "Crimson") & F.col("constituency_id").isNotNull()
    ).dropDuplicates(["ballot_id"])
    return windowed_aggregate_stream(
        counted, "cast_at", "1 hour", None, [F.count(F.lit(1)).alias("n")], out_path, checkpoint, keys=["party"],
        available_now=available_now,
    )


def score_window_sum_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, size: str, slide: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Sum of scores per time window of the score stream."""
    stream = read_stream(spark, source, "scores", max_files_per_trigger)
    return windowed_aggregate_stream(
        stream, "scored_at", size, slide, [long_sum("score").alias("total")], out_path, checkpoint,
        available_now=available_now,
    )


def window_join_stream(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ts: str,
    right_ts: str,
    seconds: int,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Inner join of two streams on keys and the same tumbling window, with
    the matches appended to a Parquet table.

    Both sides are kept in the state store, so a partner still matches however
    late it arrives.
    """
    lw = left.withColumn("window_start", window_start(left_ts, seconds))
    rw = right.withColumn("_r_window_start", window_start(right_ts, seconds))
    renamed = rw
    for k in on:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = F.col("window_start") == F.col("_r_window_start")
    for k in on:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    joined = lw.join(renamed, cond, "inner")
    rest_left = [c for c in left.columns if c not in on]
    rest_right = [c for c in right.columns if c not in on]
    out = joined.select("window_start", *on, *rest_left, *rest_right)
    writer = out.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def running_count_stream(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "running_n"
) -> DataFrame:
    """A key's count so far on every row of a stream, in ``order`` within each
    micro-batch; the count carries across micro-batches in the state store.

    Rows must arrive in order across micro-batches (as files cut by time do).
    A key's rows of one micro-batch are sorted in memory, so the micro-batch
    size (``maxFilesPerTrigger``) bounds that memory.
    """
    schema = T.StructType(list(stream.schema.fields) + [T.StructField(out, T.LongType())])
    state_schema = T.StructType([T.StructField("count", T.LongType())])

    def count(key, chunks, state):
        seen = state.get[0] if state.exists else 0
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(list(order), kind="stable")
        rows[out] = range(seen + 1, seen + len(rows) + 1)
        state.update((seen + len(rows),))
        yield rows

    return stream.groupBy(*keys).applyInPandasWithState(
        count, schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def one_to_one_join_stream(
    sources: dict[str, DataFrame],
    key: str,
    ts: str,
    timeout_seconds: int,
    delay: str,
    batch: str = "batch_id",
) -> DataFrame:
    """The one-to-one arrival protocol of ``operators.joins.one_to_one_join``
    on streams.

    Arrivals wait in the state store until the watermark (``delay`` behind
    the latest time seen) has passed them, and are then handled in
    ``(time, source)`` order, so the outcome equals the table form for every
    row not later than ``delay``.  A pending row expires as soon as the
    watermark is more than the timeout past it, because no later arrival can
    still reach it in time.  Output rows have the table form's columns.
    """
    names = list(sources)
    payload_cols = {n: [c for c in df.columns if c not in (key, ts, batch)] for n, df in sources.items()}
    first = sources[names[0]]
    tagged = []
    for i, name in enumerate(names):
        df = sources[name]
        cols = [F.col(key).alias("_key"), F.col(ts).alias("_time"), F.lit(i).alias("_src"), F.col(batch).alias("_batch")]
        for other in names:
            for c in payload_cols[other]:
                dtype = sources[other].schema[c].dataType
                cols.append((F.col(c) if other == name else F.lit(None).cast(dtype)).alias(f"{other}__{c}"))
        tagged.append(df.where(F.col(key).isNotNull()).select(*cols))
    arrivals = tagged[0]
    for t in tagged[1:]:
        arrivals = arrivals.unionByName(t)
    arrivals = arrivals.withWatermark("_time", delay).withColumn("_ts", F.unix_micros("_time"))

    payload_fields = [
        T.StructField(f"{o}__{c}", sources[o].schema[c].dataType) for o in names for c in payload_cols[o]
    ]
    out_schema = T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField(key, first.schema[key].dataType),
        T.StructField("ts", T.LongType()),
        T.StructField("row_batch", first.schema[batch].dataType),
        *payload_fields,
    ])
    payload_names = [f.name for f in payload_fields]
    state_schema = T.StructType([T.StructField("state", T.StringType())])
    timeout_us = timeout_seconds * 1_000_000

    def plain(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        if hasattr(v, "item"):
            return v.item()
        if isinstance(v, pd.Timestamp):
            return v.isoformat()
        return v

    def run(key_tuple, chunks, state):
        saved = json.loads(state.get[0]) if state.exists else {"buffer": [], "pending": {}}
        buffer, pending = saved["buffer"], saved["pending"]
        for chunk in chunks:
            for rec in chunk[["_ts", "_src", "_batch", *payload_names]].to_dict("records"):
                buffer.append({k: plain(v) for k, v in rec.items()})
        watermark_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort(key=lambda r: (r["_ts"], r["_src"], r["_batch"], json.dumps([r[c] for c in payload_names], default=str)))
        ready = [r for r in buffer if r["_ts"] <= watermark_us]
        buffer = [r for r in buffer if r["_ts"] > watermark_us]
        out = []

        def emit(kind, source, row_ts, row_batch, parts):
            row = {"kind": kind, "source": source, key: key_tuple[0], "ts": row_ts, "row_batch": row_batch}
            for c in payload_names:
                row[c] = None
            for src, rec in parts.items():
                for c in payload_cols[names[src]]:
                    row[f"{names[src]}__{c}"] = rec[f"{names[src]}__{c}"]
            out.append(row)

        def expire(now_us):
            for src in list(pending):
                rec = pending[src]
                if now_us - rec["_ts"] > timeout_us:
                    emit("expired", names[int(src)], rec["_ts"], rec["_batch"], {int(src): rec})
                    del pending[src]

        for rec in ready:
            src = str(rec["_src"])
            expire(rec["_ts"])
            if src in pending:
                emit("conflict", names[int(src)], rec["_ts"], rec["_batch"], {int(src): rec})
            elif len(pending) == len(names) - 1:
                parts = {int(s): r for s, r in pending.items()}
                parts[int(src)] = rec
                emit("matched", None, rec["_ts"], None, parts)
                pending.clear()
            else:
                pending[src] = rec
        expire(watermark_us)
        if buffer or pending:
            state.update((json.dumps({"buffer": buffer, "pending": pending}),))
            wake = [r["_ts"] for r in buffer] + [r["_ts"] + timeout_us + 1 for r in pending.values()]
            state.setTimeoutTimestamp(max(min(wake) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=out_schema.fieldNames())

    result = arrivals.groupBy("_key").applyInPandasWithState(
        run, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout
    )
    return result.withColumn("ts", F.timestamp_micros(F.col("ts")))
