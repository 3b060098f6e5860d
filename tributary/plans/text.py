"""Jobs over the sentence feed: word counts, their lookups and exports,
transactional batches, time and count windows of tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.text import token_array, token_count, tokenize, tokenize_clean
from tributary.operators.batching import partitioned_batch_slice
from tributary.operators.commits import commit_batches
from tributary.operators.lookups import request_items, state_lookup, state_lookup_sum
from tributary.operators.ordering import running_total
from tributary.operators.state import bucket_deltas, transactional_keyed_count
from tributary.operators.transforms import fan_out, route_by_prefix
from tributary.operators.windows import sliding_time_window, tumbling_time_window
from tributary.session import work_path
from tributary.sources import sinks
from tributary.sources.tables import SCHEMAS, read_stream, read_table, table_path
from tributary.streaming.jobs import (
    closing_windows_stream,
    ingest,
    late_rows_stream,
    message_tokens_stream,
    read_message_tokens,
    read_published,
    read_windows,
    word_count_stream,
    word_lines,
)

# Family and qualifier of the wide-column cells holding word totals.
WORD_FAMILY = "colum1"
WORD_QUALIFIER = "q1"
ALLOWED_DELAY_SECONDS = 600


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_feed")


def _word_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests").where(F.col("method") == "words").select("request_id", "args")


def sentence_tokens(feed: DataFrame) -> DataFrame:
    """One row per token: ``msg_id``, ``token_no`` (1-based), ``word``, ``sent_at``."""
    return tokenize(feed.select("msg_id", "sent_at", "sentence"), "sentence", "word", "token_no").select(
        "msg_id", "token_no", "word", "sent_at"
    )


def word_totals(feed: DataFrame) -> DataFrame:
    """Occurrences per token over the whole feed, copies included."""
    return feed.select(F.explode(token_array("sentence")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


def word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Count every token of the sentence feed; one row per distinct token.

    The feed is read as a stream with its declared schema; running totals
    live in Spark's state store under a checkpoint, and every micro-batch
    publishes the words it changed.  A stopped job restarts from the
    checkpoint without losing or recounting rows.  The result is the
    published table.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "word-count")
    word_count_stream(spark, table_path(data_dir, "sentence_feed"), f"{root}/totals", f"{root}/checkpoint")
    return read_published(spark, f"{root}/totals", ["word"], ["n"])


def resumable_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The sentence feed copied, as a stream with a checkpoint, into a table.

    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "sentence-ingest")
    ingest(spark, table_path(data_dir, "sentence_feed"), "sentence_feed", f"{root}/table", f"{root}/checkpoint")
    return spark.read.schema(SCHEMAS["sentence_feed"]).parquet(f"{root}/table")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """A word's count so far on every occurrence, in (sent_at, msg_id, position) order."""
    tokens = sentence_tokens(_feed(spark, data_dir))
    counted = running_total(tokens, ["word"], ["sent_at", "msg_id", "token_no"], "running_n")
    return counted.select("msg_id", "token_no", "word", "running_n")


def hourly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per UTC hour of sending time."""
    tokens = _feed(spark, data_dir).select("sent_at", F.explode(token_array("sentence")).alias("word"))
    return tumbling_time_window(tokens, "sent_at", "1 hour", [F.count(F.lit(1)).alias("n")], keys=["word"])


def approx_distinct_words_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per UTC day (HyperLogLog++, relative SD ``rsd``)."""
    feed = _feed(spark, data_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    tokens = feed.select(day.alias("sent_day"), F.explode(token_array("sentence")).alias("word"))
    return tokens.groupBy("sent_day").agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_words"))


def token_count_sliding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per 6-second window, one window every 3 seconds.

    Each row contributes its token count; sentences are not exploded.
    """
    rows = _feed(spark, data_dir).select("sent_at", token_count("sentence").alias("_t")).where(F.col("_t") > 0)
    return sliding_time_window(rows, "sent_at", "6 seconds", "3 seconds", [F.sum("_t").cast("long").alias("n_tokens")])


def token_count_tumbling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per disjoint 3-second window."""
    rows = _feed(spark, data_dir).select("sent_at", token_count("sentence").alias("_t")).where(F.col("_t") > 0)
    return tumbling_time_window(rows, "sent_at", "3 seconds", [F.sum("_t").cast("long").alias("n_tokens")])


def token_count_windows(feed: DataFrame, size: int = 1000) -> DataFrame:
    """Complete windows of ``size`` tokens in (sent_at, msg_id, position) order.

    Rows are ranked by their cumulative token count; a row's tokens span the
    windows between its first and last token, so a sentence is never
    exploded into single tokens.
    """
    return windows_of_messages(feed.select("msg_id", "sent_at", token_count("sentence").alias("tokens")), size)


def windows_of_messages(messages: DataFrame, size: int) -> DataFrame:
    """Complete windows over messages whose ``tokens`` are counted."""
    rows = messages.select("msg_id", "sent_at", F.col("tokens").alias("_t")).where(F.col("_t") > 0)
    cum = running_total(rows, [], ["sent_at", "msg_id"], "_end", value="_t")
    first = F.col("_end") - F.col("_t")  # tokens before this row
    spans = cum.select(
        "sent_at", "_t", first.alias("_before"),
        F.explode(F.sequence((first / size).cast("long") + 1, ((F.col("_end") - 1) / size).cast("long") + 1)).alias("window_no"),
    )
    lo = (F.col("window_no") - 1) * size
    hi = F.col("window_no") * size
    overlap = F.least(F.col("_before") + F.col("_t"), hi) - F.greatest(F.col("_before"), lo)
    windows = spans.groupBy("window_no").agg(
        F.sum(overlap).cast("long").alias("n_tokens"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return windows.where(F.col("n_tokens") == size)


def durable_token_count_window(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Windows of 1,000 tokens over the whole feed, in sending order.

    A stream keeps each message's token count in a durable table, whatever
    order messages arrive in; the windows are numbered over all of them.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "token-windows")
    message_tokens_stream(spark, table_path(data_dir, "sentence_feed"), f"{root}/messages", f"{root}/checkpoint")
    windows = windows_of_messages(read_message_tokens(spark, f"{root}/messages"), 1000)
    return windows.select("window_no", "n_tokens", "first_sent_at", "last_sent_at")


def late_sentences(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sentences sent more than ten minutes before an earlier row of their source partition, with the latest time until then.

    The feed is read as a stream; all other rows are kept in a table beside the late ones.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "late-sentences")
    stream = read_stream(spark, table_path(data_dir, "sentence_feed"), "sentence_feed", max_files_per_trigger)
    late_rows_stream(stream, ["part"], ["pos"], "sent_at", ALLOWED_DELAY_SECONDS, "newest_sent_at", root, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/late").select("msg_id", "part", "pos", "sent_at", "sentence", "newest_sent_at")


def hourly_token_corrections(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tokens per source partition and hour: as published when the hour closed, and those of sentences that came later.

    An hour closes ten minutes after its end, by the sending times of its partition.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "hourly-tokens")
    stream = read_stream(spark, table_path(data_dir, "sentence_feed"), "sentence_feed", max_files_per_trigger)
    counted = stream.select("part", "pos", "sent_at", F.nullif(token_count("sentence"), F.lit(0)).cast("long").alias("tokens"))
    closing_windows_stream(counted, ["part"], ["pos"], "sent_at", 3600, ALLOWED_DELAY_SECONDS, "tokens", root, f"{root}/checkpoint")
    return read_windows(spark, root, ["part"]).select(
        "part", "window_start", "published", "late", (F.col("published") + F.col("late")).alias("n_tokens")
    )


# ---------------------------------------------------------------- transactional batches

def transactional_batches(feed: DataFrame, take: int = 3) -> DataFrame:
    """Distinct messages with the transactional batch they belong to: each batch
    takes the next ``take`` messages (by ``pos``) of every source partition."""
    messages = feed.dropDuplicates(["msg_id"])
    return partitioned_batch_slice(messages, "part", ["pos"], take)


def partitioned_batch_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message with its transactional batch (three messages per source partition per batch)."""
    return transactional_batches(_feed(spark, data_dir).select("msg_id", "part", "pos"))


def transactional_global_count_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Messages per transactional batch and the running total, committed in batch order.

    Called again with the same ``run_dir``, only batches that the log lacks are
    committed; those delivered again keep their stored totals.
    """
    batches = transactional_batches(_feed(spark, data_dir).select("msg_id", "part", "pos"))
    counts = batches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("added"))
    log = commit_batches(run_dir or work_path(spark, "batch-totals"), counts)
    return log.select("batch_id", F.col("added").alias("n"), "total")


def batch_word_changes(feed: DataFrame) -> DataFrame:
    """Per batch and word: the cumulative count and the count before the batch."""
    batches = transactional_batches(feed)
    words = batches.select("batch_id", F.explode(token_array("sentence")).alias("word"))
    return transactional_keyed_count(words, ["word"])


def commit_word_counts(feed: DataFrame, log: str) -> DataFrame:
    """Commit each batch's word counts in batch order; per batch and word, the count after the batch and before it."""
    words = transactional_batches(feed).select("batch_id", F.explode(token_array("sentence")).alias("word"))
    changes = commit_batches(log, words.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("added")), ["word"])
    before = F.col("total") - F.col("added")
    return changes.select("batch_id", "word", F.col("total").alias("cum_count"), F.when(before > 0, before).alias("prev_count"))


def transactional_word_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per batch, each word's cumulative and previous count, committed in batch order.

    Called again with the same ``run_dir``, batches that were committed keep their stored counts.
    """
    return commit_word_counts(_feed(spark, data_dir), run_dir or work_path(spark, "batch-word-counts"))


def word_bucket_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the moves of words between count buckets (width 10) that feed the histogram."""
    changes = batch_word_changes(_feed(spark, data_dir))
    return bucket_deltas(changes, ["word"], width=10).select("batch_id", "word", "bucket", F.col("delta").cast("int"))


def word_frequency_histogram(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Words per count bucket after each batch, for the buckets the batch touched.

    Word counts and the histogram are both committed in batch order; the
    histogram follows from the stored counts.
    Called again with the same ``run_dir``, committed batches change neither.
    """
    root = run_dir or work_path(spark, "word-histogram")
    deltas = bucket_deltas(commit_word_counts(_feed(spark, data_dir), f"{root}/counts"), ["word"], width=10)
    moves = deltas.groupBy("batch_id", "bucket").agg(F.sum("delta").alias("added"))
    return commit_batches(f"{root}/histogram", moves, ["bucket"]).select("batch_id", "bucket", F.col("total").alias("n_words"))


# ---------------------------------------------------------------- routing

def fan_out_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence delivered to branch A and to branch B."""
    return fan_out(_feed(spark, data_dir).select("msg_id", "sentence"), ["A", "B"])


def routed_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences starting with ``A`` go to route A, with ``B`` to route B; others
    are dropped.  Each route is written to its own ``route=<name>`` folder."""
    routed = route_by_prefix(_feed(spark, data_dir).select("msg_id", "sentence"), "sentence", {"A": "A", "B": "B"})
    path = work_path(spark, "routes")
    routed.write.partitionBy("route").parquet(path)
    stored = spark.read.schema("msg_id long, sentence string, route string").parquet(path)
    return stored.select("route", "msg_id", "sentence")


def reliable_word_lines(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Trimmed, non-empty words with their position among the kept words.

    The words are also written, one per line, to a text folder by a stream
    with a checkpoint, so a restart delivers unfinished input again.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "word-lines")
    word_lines(spark, table_path(data_dir, "sentence_feed"), f"{root}/text", f"{root}/checkpoint")
    feed = _feed(spark, data_dir).select("msg_id", "sentence")
    return tokenize_clean(feed, "sentence", "word", "token_no").select("msg_id", "token_no", "word")


# ---------------------------------------------------------------- stored totals and requests

def word_count_kv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals as key-value rows with JSON number values, written as a table."""
    return sinks.publish(word_kv_rows(spark, data_dir), work_path(spark, "word-kv"))


def word_kv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals as key-value rows, before they are written."""
    return sinks.kv_export(word_totals(_feed(spark, data_dir)), "word", ["n"])


def word_count_wide_column_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals as one wide-column cell per word, written in row-key order."""
    cells = sinks.wide_column_export(word_totals(_feed(spark, data_dir)), ["word"], WORD_FAMILY, WORD_QUALIFIER, ["n"])
    return sinks.write_sorted(cells, work_path(spark, "word-cells"), "row_key")


def published_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish word totals as a key-value table and return the table as stored."""
    return word_count_kv_export(spark, data_dir)


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the stored counts of the words listed in each word request."""
    kv = published_word_totals(spark, data_dir)
    totals = kv.select(F.col("key").alias("word"), F.col("value").cast("long").alias("n"))
    return state_lookup_sum(_word_requests(spark, data_dir), totals, "word", "n", sep=" ")


def word_lookup_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored count of each listed word; words never seen are left out."""
    items = request_items(_word_requests(spark, data_dir), " ", "word", "token_no")
    totals = word_totals(_feed(spark, data_dir))
    return items.join(totals, on="word", how="inner").select("request_id", "token_no", "word", "n")


def word_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed word of a word request with its stored count, null when the
    word was never seen; a word listed twice gives two rows."""
    totals = word_totals(_feed(spark, data_dir))
    return state_lookup(_word_requests(spark, data_dir), totals, "word", ["n"], sep=" ", position="token_no")


def kv_multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded count per requested word from the published key-value totals."""
    kv = published_word_totals(spark, data_dir)
    items = request_items(_word_requests(spark, data_dir), " ", "key", "token_no")
    got = sinks.kv_multi_get(items, "key", kv, T.LongType(), "n")
    return got.select("request_id", "token_no", "key", "n")


# ---------------------------------------------------------------- expected results as DuckDB SQL

# Tokens of every sentence with their 1-based position, by the same split rule.
_TOKENS_SQL = """
WITH arr AS (
  SELECT msg_id, part, pos, sent_at, sentence,
         CASE WHEN sentence = '' THEN ['']
              WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(sentence, ' '), ' ') END AS toks
  FROM sentence_feed WHERE sentence IS NOT NULL),
tok AS (
  SELECT msg_id, part, pos, sent_at, unnest(toks) AS word, unnest(range(1, len(toks) + 1)) AS token_no FROM arr)
"""

WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*)::BIGINT AS n FROM tok GROUP BY word"

RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT msg_id, token_no::INTEGER AS token_no, word,
       row_number() OVER (PARTITION BY word ORDER BY sent_at, msg_id, token_no)::BIGINT AS running_n
FROM tok"""

HOURLY_WORD_COUNTS_SQL = _TOKENS_SQL + """
SELECT to_timestamp((epoch_us(sent_at) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(sent_at) // 3600000000) * 3600 + 3600) AS window_end,
       word, count(*)::BIGINT AS n
FROM tok GROUP BY 1, 2, 3"""

TOKEN_COUNT_SLIDING_TIME_SQL = _TOKENS_SQL + """
, starts AS (
  SELECT (epoch_us(sent_at) // 3000000) * 3 AS s FROM tok
  UNION ALL
  SELECT (epoch_us(sent_at) // 3000000) * 3 - 3 AS s FROM tok)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 6) AS window_end, count(*)::BIGINT AS n_tokens
FROM starts GROUP BY s"""

TOKEN_COUNT_TUMBLING_TIME_SQL = _TOKENS_SQL + """
SELECT to_timestamp((epoch_us(sent_at) // 3000000) * 3) AS window_start,
       to_timestamp((epoch_us(sent_at) // 3000000) * 3 + 3) AS window_end,
       count(*)::BIGINT AS n_tokens
FROM tok GROUP BY 1, 2"""

TOKEN_COUNT_WINDOWS_SQL = _TOKENS_SQL + """
, ranked AS (SELECT sent_at, row_number() OVER (ORDER BY sent_at, msg_id, token_no) AS r FROM tok)
SELECT ((r - 1) // 1000 + 1)::BIGINT AS window_no, count(*)::BIGINT AS n_tokens,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM ranked GROUP BY 1 HAVING count(*) = 1000"""

_BATCHES_SQL = """
WITH msg AS (SELECT DISTINCT msg_id, part, pos, sentence FROM sentence_feed),
batches AS (
  SELECT msg_id, part, pos, sentence,
         ((row_number() OVER (PARTITION BY part ORDER BY pos) - 1) // 3 + 1)::BIGINT AS batch_id
  FROM msg)
"""

PARTITIONED_BATCH_SLICE_SQL = _BATCHES_SQL + "SELECT msg_id, part, pos, batch_id FROM batches"

LATE_SENTENCES_SQL = """
SELECT msg_id, part, pos, sent_at, sentence, newest_sent_at
FROM (SELECT *, max(sent_at) OVER (PARTITION BY part ORDER BY pos RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_sent_at
      FROM sentence_feed)
WHERE newest_sent_at > sent_at + INTERVAL 10 MINUTE"""

HOURLY_TOKEN_CORRECTIONS_SQL = """
WITH f AS (
  SELECT part, time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start,
         CASE WHEN sentence = '' THEN 1 WHEN rtrim(sentence, ' ') = '' THEN 0
              ELSE len(string_split(rtrim(sentence, ' '), ' ')) END AS tokens,
         max(sent_at) OVER (PARTITION BY part ORDER BY pos RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM sentence_feed),
g AS (SELECT *, coalesce(newest >= window_start + INTERVAL 70 MINUTE, false) AS is_late FROM f WHERE tokens > 0)
SELECT part, window_start, coalesce(sum(tokens) FILTER (NOT is_late), 0)::BIGINT AS published,
       coalesce(sum(tokens) FILTER (is_late), 0)::BIGINT AS late, sum(tokens)::BIGINT AS n_tokens
FROM g GROUP BY part, window_start"""

TRANSACTIONAL_GLOBAL_COUNT_SQL = _BATCHES_SQL + """
, per_batch AS (SELECT batch_id, count(*)::BIGINT AS n FROM batches GROUP BY batch_id)
SELECT batch_id, n, (sum(n) OVER (ORDER BY batch_id))::BIGINT AS total FROM per_batch"""

_WORD_CHANGES_SQL = _BATCHES_SQL + """
, words AS (
  SELECT batch_id,
         unnest(CASE WHEN sentence = '' THEN ['']
                     WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(sentence, ' '), ' ') END) AS word
  FROM batches WHERE sentence IS NOT NULL),
per_batch AS (SELECT batch_id, word, count(*) AS c FROM words GROUP BY 1, 2),
changes AS (
  SELECT batch_id, word, c,
         (sum(c) OVER (PARTITION BY word ORDER BY batch_id))::BIGINT AS cum_count
  FROM per_batch)
"""

TRANSACTIONAL_WORD_COUNTS_SQL = _WORD_CHANGES_SQL + """
SELECT batch_id, word, cum_count, CASE WHEN cum_count - c > 0 THEN (cum_count - c)::BIGINT END AS prev_count
FROM changes"""

_DELTAS_SQL = _WORD_CHANGES_SQL + """
, deltas AS (
  SELECT batch_id, word, (cum_count // 10)::BIGINT AS bucket, 1 AS delta FROM changes
  WHERE cum_count = c OR cum_count // 10 <> (cum_count - c) // 10
  UNION ALL
  SELECT batch_id, word, ((cum_count - c) // 10)::BIGINT AS bucket, -1 AS delta FROM changes
  WHERE cum_count > c AND cum_count // 10 <> (cum_count - c) // 10)
"""

WORD_BUCKET_DELTAS_SQL = _DELTAS_SQL + "SELECT batch_id, word, bucket, delta::INTEGER AS delta FROM deltas"

WORD_FREQUENCY_HISTOGRAM_SQL = _DELTAS_SQL + """
, per_bucket AS (SELECT batch_id, bucket, sum(delta) AS d FROM deltas GROUP BY 1, 2)
SELECT batch_id, bucket, (sum(d) OVER (PARTITION BY bucket ORDER BY batch_id))::BIGINT AS n_words FROM per_bucket"""

FAN_OUT_SENTENCES_SQL = """
SELECT 'A' AS branch, msg_id, sentence FROM sentence_feed
UNION ALL
SELECT 'B' AS branch, msg_id, sentence FROM sentence_feed"""

ROUTED_SENTENCES_SQL = """
SELECT CASE WHEN starts_with(sentence, 'A') THEN 'A' ELSE 'B' END AS route, msg_id, sentence
FROM sentence_feed WHERE starts_with(sentence, 'A') OR starts_with(sentence, 'B')"""

RELIABLE_WORD_LINES_SQL = """
WITH arr AS (
  SELECT msg_id,
         list_filter(
           list_transform(
             CASE WHEN sentence = '' THEN ['']
                  WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(sentence, ' '), ' ') END,
             lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
           lambda x: x <> '') AS toks
  FROM sentence_feed WHERE sentence IS NOT NULL)
SELECT msg_id, unnest(range(1, len(toks) + 1))::INTEGER AS token_no, unnest(toks) AS word FROM arr"""

WORD_COUNT_KV_EXPORT_SQL = _TOKENS_SQL + """
SELECT NULL::VARCHAR AS namespace, word AS key, CAST(count(*) AS VARCHAR) AS value FROM tok GROUP BY word"""

WORD_COUNT_WIDE_COLUMN_EXPORT_SQL = _TOKENS_SQL + """
SELECT word AS row_key, 'colum1' AS family, 'q1' AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM tok GROUP BY word"""

_REQUEST_TOKENS_SQL = """
, req AS (
  SELECT request_id, args,
         CASE WHEN args = '' THEN ['']
              WHEN rtrim(args, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(args, ' '), ' ') END AS toks
  FROM requests WHERE method = 'words'),
req_tok AS (
  SELECT request_id, unnest(toks) AS word, unnest(range(1, len(toks) + 1))::INTEGER AS token_no
  FROM req WHERE args IS NOT NULL),
totals AS (SELECT word, count(*)::BIGINT AS n FROM tok GROUP BY word)
"""

WORD_COUNT_QUERY_SQL = _TOKENS_SQL + _REQUEST_TOKENS_SQL + """
, sums AS (SELECT request_id, sum(n) AS s FROM req_tok JOIN totals USING (word) GROUP BY request_id)
SELECT request_id, args, coalesce(s, 0)::BIGINT AS total FROM req LEFT JOIN sums USING (request_id)"""

WORD_LOOKUP_PRESENT_SQL = _TOKENS_SQL + _REQUEST_TOKENS_SQL + """
SELECT request_id, token_no, word, n FROM req_tok JOIN totals USING (word)"""

KV_MULTI_GET_SQL = _TOKENS_SQL + _REQUEST_TOKENS_SQL + """
SELECT request_id, token_no, word AS key, n FROM req_tok LEFT JOIN totals USING (word)"""

RESUMABLE_INGEST_SQL = "SELECT msg_id, part, pos, sent_at, sentence FROM sentence_feed"

WORD_STATE_LOOKUP_SQL = _TOKENS_SQL + _REQUEST_TOKENS_SQL + """
SELECT request_id, token_no, word, n FROM req_tok LEFT JOIN totals USING (word)"""
