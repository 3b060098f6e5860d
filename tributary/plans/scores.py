"""Score jobs: per-batch and per-partition sums, count and time windows,
cumulative totals, and the basic row operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.aggregates import (
    batch_count as count_per_batch,
    batch_group_sum as sum_per_batch_and_key,
    batch_sum as sum_per_batch,
    logical_partition,
    long_sum,
    partition_group_sum as sum_per_partition_and_key,
    partition_sum as sum_per_partition,
)
from tributary.operators.batching import batch_slice as slice_in_order
from tributary.operators.ordering import running_total
from tributary.operators.transforms import derive_sum, partition_profile as spread_over, peek, project
from tributary.operators.windows import sliding_count_window, sliding_time_window, tumbling_count_window
from tributary.session import work_path
from tributary.sources.tables import read_table, table_path
from tributary.streaming.jobs import read_published, score_totals_stream


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")


def batch_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct score records cut into consecutive slices of ten in stream order."""
    records = _scores(spark, data_dir).select("score_id", "seq").dropDuplicates(["score_id"])
    return slice_in_order(records, ["seq"], 10, out="slice_no").select("score_id", "seq", "slice_no")


def batch_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of scores per batch and user name (names as written; null is a group)."""
    return sum_per_batch_and_key(_scores(spark, data_dir), ["user_name"], "score")


def batch_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 64-bit score total per batch."""
    return sum_per_batch(_scores(spark, data_dir), "score")


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch."""
    return count_per_batch(_scores(spark, data_dir))


def partition_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the score sum of each logical partition (score id mod 3), zeros included."""
    return sum_per_partition(_scores(spark, data_dir), logical_partition("score_id", 3), 3, "score")


def partition_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and logical partition (score id mod 3), the score sum of each user, partitions not merged."""
    scores = _scores(spark, data_dir)
    return sum_per_partition_and_key(scores, logical_partition("score_id", 3), ["user_name"], "score").select(
        "batch_id", "part_no", "user_name", "total"
    )


def derive_score_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score row with score + bonus appended as a 64-bit total."""
    scores = _scores(spark, data_dir).select("score_id", "user_name", "score", "bonus")
    return derive_sum(scores, "score", "bonus", "total")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score row reduced to user name and score."""
    return project(_scores(spark, data_dir), ["user_name", "score"])


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread rows over 4 partitions by user and report where each user landed."""
    spread = spread_over(_scores(spark, data_dir).select("user_name"), 4, ["user_name"])
    per_part = spread.groupBy("user_name", "partition").agg(F.count(F.lit(1)).alias("_n"))
    return per_part.groupBy("user_name").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_partitions")
    )


PEEK_METRICS: dict[str, Observation] = {}


def peek_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score rows unchanged; the row count is reported through an observation
    (``PEEK_METRICS['scores'].get['rows']`` once the result has been consumed)."""
    out, observation = peek(_scores(spark, data_dir), "scores_peek")
    PEEK_METRICS["scores"] = observation
    return out


def sliding_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score totals over 10-second windows starting every 5 seconds."""
    scores = _scores(spark, data_dir).select("scored_at", "score")
    return sliding_time_window(scores, "scored_at", "10 seconds", "5 seconds", [long_sum("score").alias("total")])


def tumbling_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score totals of each complete block of 1,000 rows in stream order."""
    return tumbling_count_window(_scores(spark, data_dir).select("seq", "score"), ["seq"], 1000, "score")


def sliding_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 100 rows, the score total of the last 1,000 rows in stream order."""
    return sliding_count_window(_scores(spark, data_dir).select("seq", "score"), ["seq"], 1000, 100, "score")


def score_totals(scores: DataFrame) -> DataFrame:
    """Score total and row count per non-null user name."""
    return (
        scores.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(long_sum("score").alias("total"), F.count(F.lit(1)).alias("n_rows"))
    )


def user_score_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Cumulative score and row count per user.

    The score feed is read as a stream; totals live in Spark's state store and
    each micro-batch publishes the users it changed, so the table is updated
    after every batch and a restart counts no batch twice.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "user-score-totals")
    score_totals_stream(spark, table_path(data_dir, "scores"), f"{root}/totals", f"{root}/checkpoint")
    return read_published(spark, f"{root}/totals", ["user_name"], ["total", "n_rows"])


def score_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's scores in sessions that end after ``gap_seconds`` without a score.

    Rows of a user in one slot of that length always share a session, so they
    are summed first; only the slots are ordered, however many rows a user has.
    """
    gap = gap_seconds * 1_000_000
    rows = _scores(spark, data_dir).where(F.col("user_name").isNotNull()).select(
        "user_name", F.unix_micros("scored_at").alias("at"), "score"
    )
    slots = rows.groupBy("user_name", F.expr(f"(at - pmod(at, {gap})) div {gap}").alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n_rows"), long_sum("score").alias("total")
    )
    ordered = Window.partitionBy("user_name").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(ordered) > gap, F.lit(True)).cast("int")
    numbered = slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(ordered))
    return numbered.groupBy("user_name", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("n_rows").alias("n_rows"), long_sum("total").alias("total"),
    ).drop("session")


def score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users ranked by total score at the end of each UTC day with a score, with their rank on the board before.

    Scores are summed per user and day first.  Ranks come from the number of
    users per total, so no task has to order a whole board.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scored_at") / 86400).cast("int"))
    daily = _scores(spark, data_dir).where("user_name is not null").groupBy("user_name", day.alias("day")).agg(long_sum("score").alias("added"))
    # One row for each day: small enough for one task.
    boards = daily.select("day").distinct().select(
        "day", F.row_number().over(Window.orderBy("day")).alias("board"), F.count("*").over(Window.partitionBy()).cast("int").alias("last")
    )
    by_day = Window.partitionBy("user_name").orderBy("board")  # at most one row a day
    until = F.coalesce(F.lead("board").over(by_day) - 1, F.col("last"))
    standing = daily.join(boards, "day").select(
        "user_name", F.sum("added").over(by_day).alias("total"), F.sequence("board", until).alias("boards")
    ).select("user_name", "total", F.explode("boards").alias("board"))
    ties = standing.groupBy("board", "total").agg(F.count("*").alias("n"))
    ranks = running_total(ties, ["board"], [F.col("total").desc()], "reached", "n").select(
        "board", "total", (F.col("reached") - F.col("n") + 1).alias("rank_no")
    )
    ranked = standing.join(ranks, ["board", "total"]).join(boards.select("board", "day"), "board")
    return ranked.select("day", "user_name", "total", "rank_no", F.lag("rank_no").over(by_day).alias("prev_rank"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

BATCH_SLICE_SQL = """
WITH r AS (SELECT DISTINCT score_id, seq FROM scores)
SELECT score_id, seq, ((row_number() OVER (ORDER BY seq) - 1) // 10 + 1)::BIGINT AS slice_no FROM r"""

BATCH_GROUP_SUM_SQL = """
SELECT batch_id, user_name, coalesce(sum(score), 0)::BIGINT AS total FROM scores GROUP BY 1, 2"""

BATCH_SUM_SQL = "SELECT batch_id, coalesce(sum(score), 0)::BIGINT AS total FROM scores GROUP BY 1"

BATCH_COUNT_SQL = "SELECT batch_id, count(*)::BIGINT AS n FROM scores GROUP BY 1"

PARTITION_SUM_SQL = """
WITH grid AS (SELECT DISTINCT batch_id, p.part_no FROM scores, (SELECT unnest([0, 1, 2]) AS part_no) p),
sums AS (SELECT batch_id, (((score_id % 3) + 3) % 3) AS part_no, sum(score) AS s FROM scores GROUP BY 1, 2)
SELECT batch_id, part_no::INTEGER AS part_no, coalesce(s, 0)::BIGINT AS total FROM grid LEFT JOIN sums USING (batch_id, part_no)"""

PARTITION_GROUP_SUM_SQL = """
SELECT batch_id, (((score_id % 3) + 3) % 3)::INTEGER AS part_no, user_name, coalesce(sum(score), 0)::BIGINT AS total
FROM scores GROUP BY 1, 2, 3"""

DERIVE_SCORE_TOTAL_SQL = """
SELECT score_id, user_name, score, bonus, (score::BIGINT + bonus::BIGINT) AS total FROM scores"""

PROJECT_COLUMNS_SQL = "SELECT user_name, score FROM scores"

PARTITION_PROFILE_SQL = "SELECT user_name, count(*)::BIGINT AS n_rows, 1::BIGINT AS n_partitions FROM scores GROUP BY 1"

PEEK_PASSTHROUGH_SQL = "SELECT score_id, seq, batch_id, part, user_name, score, bonus, scored_at FROM scores"

SLIDING_WINDOW_SUM_SQL = """
WITH s AS (
  SELECT (epoch_us(scored_at) // 5000000) * 5 AS ws, score FROM scores
  UNION ALL
  SELECT (epoch_us(scored_at) // 5000000) * 5 - 5 AS ws, score FROM scores)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, coalesce(sum(score), 0)::BIGINT AS total
FROM s GROUP BY ws"""

TUMBLING_COUNT_SUM_SQL = """
WITH r AS (SELECT score, row_number() OVER (ORDER BY seq) AS rk FROM scores)
SELECT ((rk - 1) // 1000 + 1)::BIGINT AS window_no, count(*)::BIGINT AS n_rows, coalesce(sum(score), 0)::BIGINT AS total
FROM r GROUP BY 1 HAVING count(*) = 1000"""

SLIDING_COUNT_SUM_SQL = """
WITH r AS (SELECT score, row_number() OVER (ORDER BY seq) AS rk FROM scores),
k AS (SELECT unnest(range(1, (SELECT count(*) FROM scores) // 100 + 1)) AS k)
SELECT k.k::BIGINT AS window_no, count(*)::BIGINT AS n_rows, coalesce(sum(score), 0)::BIGINT AS total
FROM k JOIN r ON r.rk BETWEEN greatest(1, k.k * 100 - 999) AND k.k * 100
GROUP BY k.k"""

SCORE_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(scored_at - lag(scored_at) OVER w > INTERVAL 30 MINUTE, true)::INTEGER AS starts
  FROM scores WHERE user_name IS NOT NULL WINDOW w AS (PARTITION BY user_name ORDER BY scored_at)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY scored_at) AS session FROM marked)
SELECT user_name, min(scored_at) AS session_start, max(scored_at) AS session_end, count(*)::BIGINT AS n_rows,
       coalesce(sum(score), 0)::BIGINT AS total
FROM numbered GROUP BY user_name, session"""

USER_SCORE_TOTALS_SQL = """
SELECT user_name, coalesce(sum(score), 0)::BIGINT AS total, count(*)::BIGINT AS n_rows
FROM scores WHERE user_name IS NOT NULL GROUP BY 1"""

SCORE_LEADERBOARD_SQL = """
WITH s AS (SELECT user_name, scored_at::DATE AS day, score FROM scores WHERE user_name IS NOT NULL),
boards AS (SELECT day, row_number() OVER (ORDER BY day) AS no FROM (SELECT DISTINCT day FROM s)),
standing AS (
  SELECT b.day, b.no, user_name, coalesce(sum(score), 0)::BIGINT AS total FROM boards b JOIN s ON s.day <= b.day GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY no ORDER BY total DESC) AS rank_no FROM standing)
SELECT r.day, r.user_name, r.total, r.rank_no::BIGINT AS rank_no, p.rank_no::BIGINT AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.user_name = r.user_name AND p.no = r.no - 1"""
