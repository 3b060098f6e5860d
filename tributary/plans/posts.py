"""Post jobs: hashtag mentions per country, per batch and cumulatively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.aggregates import batch_group_count
from tributary.operators.lookups import state_lookup
from tributary.operators.transforms import filter_contains
from tributary.operators.windows import tumbling_time_window
from tributary.session import work_path
from tributary.sources import sinks
from tributary.sources.tables import read_table

# The hashtag the topic jobs track, matched as a case-sensitive substring.
TOPIC_TAG = "#GoalRush"


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def topic_by_country(spark: SparkSession, data_dir: str, tag: str = TOPIC_TAG) -> DataFrame:
    """Posts mentioning the hashtag per batch and country (country as written; null is a group)."""
    matching = filter_contains(_posts(spark, data_dir).select("batch_id", "country", "text"), "text", tag)
    return batch_group_count(matching, ["country"])


def topic_totals(posts: DataFrame, tag: str = TOPIC_TAG) -> DataFrame:
    """Posts mentioning the hashtag per country over the whole feed; null countries are left out."""
    matching = filter_contains(posts.select("country", "text"), "text", tag).where(F.col("country").isNotNull())
    return matching.groupBy("country").agg(F.count(F.lit(1)).alias("n"))


def topic_lookup(spark: SparkSession, data_dir: str, tag: str = TOPIC_TAG) -> DataFrame:
    """Publish cumulative per-country counts, then answer country-list requests."""
    totals = sinks.publish(topic_totals(_posts(spark, data_dir), tag), work_path(spark, "topic-totals"))
    requests = read_table(spark, data_dir, "requests").where(F.col("method") == "countries")
    return state_lookup(requests, totals, "country", ["n"], sep=",", position="item_no")


def trending_hashtags(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The hashtags that most posts mention, per UTC day of creation and country as written; ties go by code points.

    Posts are cut down to their hashtags before copies are removed, so texts are not shuffled.
    """
    tags = F.array_distinct(F.filter(F.split("text", " "), lambda word: word.startswith("#") & (F.length(word) > 1)))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    tagged = _posts(spark, data_dir).select("post_id", day.alias("day"), "country", tags.alias("tags")).where(F.size("tags") > 0)
    mentions = tagged.dropDuplicates(["post_id"]).select("day", "country", F.explode("tags").alias("hashtag"))
    counts = mentions.groupBy("day", "country", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("day", "country").orderBy(F.desc("n"), "hashtag"))
    return counts.withColumn("rank_no", place).where(F.col("rank_no") <= top).select("day", "country", "rank_no", "hashtag", "n")


# ---------------------------------------------------------------- expected results as DuckDB SQL

TOPIC_BY_COUNTRY_SQL = """
SELECT batch_id, country, count(*)::BIGINT AS n FROM posts WHERE contains(text, '#GoalRush') GROUP BY 1, 2"""

TRENDING_HASHTAGS_SQL = """
WITH mention AS (
  SELECT DISTINCT post_id, created_at::DATE AS day, country, unnest(string_split(text, ' ')) AS hashtag FROM posts),
counts AS (
  SELECT day, country, hashtag, count(*)::BIGINT AS n FROM mention
  WHERE starts_with(hashtag, '#') AND hashtag <> '#' GROUP BY ALL)
SELECT day, country, (row_number() OVER best)::INTEGER AS rank_no, hashtag, n FROM counts
WINDOW best AS (PARTITION BY day, country ORDER BY n DESC, hashtag) QUALIFY row_number() OVER best <= 3"""

TOPIC_LOOKUP_SQL = """
WITH totals AS (
  SELECT country, count(*)::BIGINT AS n FROM posts
  WHERE contains(text, '#GoalRush') AND country IS NOT NULL GROUP BY country),
req AS (
  SELECT request_id,
         CASE WHEN args = '' THEN ['']
              WHEN rtrim(args, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(args, ','), ',') END AS items
  FROM requests WHERE method = 'countries' AND args IS NOT NULL),
item AS (SELECT request_id, unnest(items) AS country, unnest(range(1, len(items) + 1))::INTEGER AS item_no FROM req)
SELECT request_id, item_no, country, n FROM item LEFT JOIN totals USING (country)"""


def hourly_topic_counts(spark: SparkSession, data_dir: str, tag: str = TOPIC_TAG) -> DataFrame:
    """Posts mentioning the hashtag per country and UTC hour of creation, for
    trend views of the topic.  Countries are taken as written; null is a group."""
    matching = filter_contains(_posts(spark, data_dir).select("created_at", "country", "text"), "text", tag)
    return tumbling_time_window(matching, "created_at", "1 hour", [F.count(F.lit(1)).alias("n")], keys=["country"])


HOURLY_TOPIC_COUNTS_SQL = """
SELECT to_timestamp((epoch_us(created_at) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(created_at) // 3600000000) * 3600 + 3600) AS window_end,
       country, count(*)::BIGINT AS n
FROM posts WHERE contains(text, '#GoalRush') GROUP BY 1, 2, 3"""
