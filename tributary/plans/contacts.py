"""Contact jobs: joining the contact feed with the traits feed (per batch,
per window, one-to-one), recoding, and counting names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.aggregates import logical_partition, partition_value_counts
from tributary.operators.joins import batch_completeness, batch_join, one_to_one_join, window_join
from tributary.operators.ordering import running_max
from tributary.operators.state import accumulate
from tributary.operators.transforms import filter_prefix, merge, recode, split_by
from tributary.session import work_path
from tributary.sources.tables import read_stream, read_table, table_path
from tributary.streaming.jobs import batch_partners_stream, name_totals_stream, read_published

# Raw sex codes and what they are recoded to; any other value drops the row.
SEX_CODES = {"Boy": "male", "Girl": "female"}
JOIN_TIMEOUT_SECONDS = 30
WINDOW_SECONDS = 20


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts")


def _traits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_traits")


def contact_batch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts joined to traits on contact id, only between rows of the same batch; repeated rows multiply."""
    contacts = _contacts(spark, data_dir).select("contact_id", "batch_id", "name", "tel")
    traits = _traits(spark, data_dir).select("contact_id", "batch_id", "sex", "age")
    return batch_join(contacts, traits, ["contact_id"])


def contact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-batch join of the two feeds, keeping phones that start with 186."""
    contacts = filter_prefix(_contacts(spark, data_dir).select("contact_id", "batch_id", "name", "tel"), "tel", "186")
    traits = _traits(spark, data_dir).select("contact_id", "batch_id", "sex", "age")
    return batch_join(contacts, traits, ["contact_id"], keep_batch=False)


def split_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode sex codes, split into male and female branches and merge them."""
    traits = recode(_traits(spark, data_dir).select("contact_id", "sex"), "sex", SEX_CODES)
    branches = split_by(traits, "sex", ["male", "female"])
    return merge(branches["male"], branches["female"])


def windowed_contact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts joined to traits seen in the same 20-second window (epoch-aligned) on contact id."""
    contacts = _contacts(spark, data_dir).select("contact_id", "name", "tel", "seen_at")
    traits = _traits(spark, data_dir).select("contact_id", "sex", "age", F.col("seen_at").alias("trait_seen_at"))
    joined = window_join(contacts, traits, ["contact_id"], "seen_at", "trait_seen_at", WINDOW_SECONDS)
    return joined.select("window_start", "contact_id", "name", "tel", "sex", "age")


def contact_window_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windowed contact join keeping every contact; traits are null where no partner shares the window."""
    contacts = _contacts(spark, data_dir).select("contact_id", "name", "tel", "seen_at")
    traits = _traits(spark, data_dir).select("contact_id", "sex", "age", F.col("seen_at").alias("trait_seen_at"))
    joined = window_join(contacts, traits, ["contact_id"], "seen_at", "trait_seen_at", WINDOW_SECONDS, how="left")
    return joined.select("window_start", "contact_id", "name", "tel", "sex", "age")


def one_to_one_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, expired rows and conflicts of the one-to-one contact join."""
    return one_to_one_join(
        {"contacts": _contacts(spark, data_dir), "contact_traits": _traits(spark, data_dir)},
        "contact_id", "seen_at", JOIN_TIMEOUT_SECONDS,
    )


def single_contact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per one-to-one match of a contact with its traits, stamped with the time of the completing row."""
    outcomes = one_to_one_outcomes(spark, data_dir)
    return outcomes.where(F.col("kind") == "matched").select(
        "contact_id",
        F.col("contacts__name").alias("name"),
        F.col("contacts__tel").alias("tel"),
        F.col("contact_traits__sex").alias("sex"),
        F.col("contact_traits__age").alias("age"),
        F.col("ts").alias("matched_at"),
    )


def _unmatched(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    outcomes = one_to_one_outcomes(spark, data_dir)
    return outcomes.where(F.col("kind") == kind).select(
        "source", "contact_id", F.col("ts").alias("seen_at"), F.col("row_batch").alias("batch_id")
    )


def single_join_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the one-to-one contact join that found no partner within 30 seconds (or before the input ended)."""
    return _unmatched(spark, data_dir, "expired")


def single_join_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived while their own feed already had an unmatched row pending for the contact id."""
    return _unmatched(spark, data_dir, "conflict")


def three_feed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, expired rows and conflicts of contacts, traits and places, whose pending rows expire together.

    Rows of one feed at one time are taken in the order of their columns.
    """
    feeds = {name: read_table(spark, data_dir, name).withColumn("_batch", F.lit(0)) for name in ("contacts", "contact_traits", "contact_places")}
    return one_to_one_join(feeds, "contact_id", "seen_at", JOIN_TIMEOUT_SECONDS, batch="_batch", together=True)


def three_feed_single_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contact whose contact, traits and places rows all arrived within 30 seconds of the first.

    All outcomes are stored, each kind in its own folder: expired and
    conflicting rows are set aside, not lost.
    """
    path = work_path(spark, "three-feed-join")
    outcomes = three_feed_outcomes(spark, data_dir)
    outcomes.write.partitionBy("kind").parquet(path)
    matched = spark.read.schema(outcomes.schema).parquet(path).where(F.col("kind") == "matched")
    fields = {"contacts": ["name", "tel"], "contact_traits": ["sex", "age"], "contact_places": ["city", "country"]}
    return matched.select(
        "contact_id", *[F.col(f"{feed}__{c}").alias(c) for feed, names in fields.items() for c in names], F.col("ts").alias("matched_at")
    )


def contact_batch_reconciliation(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per batch: the contacts, the traits, and how many contacts found traits in the batch, only in a later one, or in neither.

    Both feeds are read as streams and meet in the state store, so a partner
    counts whichever feed brings it first.  Repeated rows count once.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "contact-reconciliation")
    contacts, traits = (
        read_stream(spark, table_path(data_dir, feed), feed, max_files_per_trigger) for feed in ("contacts", "contact_traits")
    )
    batch_partners_stream(contacts, traits, "contact_id", f"{root}/partners", f"{root}/checkpoint")
    return batch_completeness(read_published(spark, f"{root}/partners", ["contact_id"], ["left_batches", "right_batches"])).select(
        "batch_id", F.col("n_left").alias("n_contacts"), F.col("n_right").alias("n_traits"), "n_matched", "n_late", "n_missing"
    )


def partition_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and logical partition (contact_id mod 4), rows per name."""
    contacts = _contacts(spark, data_dir)
    return partition_value_counts(contacts, logical_partition("contact_id", 4), "name").select("batch_id", "part", "name", "n")


def name_totals_from(contacts: DataFrame) -> DataFrame:
    """Per-batch name counts added into totals."""
    per_batch = contacts.where(F.col("name").isNotNull()).groupBy("batch_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return accumulate(None, per_batch, ["name"], ["n"])


def name_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Occurrences per name over all batches.

    The contact feed is read as a stream; each micro-batch's counts are added
    to totals in Spark's state store and the changed totals are published.
    A restart from the checkpoint counts no batch twice.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "name-totals")
    name_totals_stream(spark, table_path(data_dir, "contacts"), f"{root}/totals", f"{root}/checkpoint")
    return read_published(spark, f"{root}/totals", ["name"], ["n"])


#: The fields of a contact's record, by the feed that brings them.
RECORD_FIELDS = {"contacts": ["name", "tel"], "contact_traits": ["sex", "age"], "contact_places": ["city", "country"]}


def _record_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The rows of the three feeds under each other, and the names of the record's fields."""
    feeds = [read_table(spark, data_dir, feed).select("contact_id", "seen_at", *names) for feed, names in RECORD_FIELDS.items()]
    rows = feeds[0].unionByName(feeds[1], allowMissingColumns=True).unionByName(feeds[2], allowMissingColumns=True)
    return rows, [name for names in RECORD_FIELDS.values() for name in names]


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each contact's record, with the time from which and until which it was valid (null: still valid).

    A field has its newest non-null value, at equal times the greatest.  A
    version begins with the contact's first row and whenever a field changes.
    Rows are merged by contact and time before they are put in order, and a
    contact with very many rows is spread over tasks.
    """
    rows, fields = _record_rows(spark, data_dir)
    times = rows.groupBy("contact_id", "seen_at").agg(*[F.max(c).alias(c) for c in fields])
    newest = [F.when(F.col(c).isNotNull(), F.struct("seen_at", F.col(c).alias("value"))) for c in fields]
    before = running_max(
        times, ["contact_id"], ["seen_at"], [*[f"_{c}" for c in fields], "_seen"], [*newest, F.col("seen_at")], before=True
    )
    changed = F.col("_seen").isNull()
    for c in fields:
        changed |= F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}.value"))
    versions = before.where(changed).select(
        "contact_id", *[F.coalesce(F.col(c), F.col(f"_{c}.value")).alias(c) for c in fields], F.col("seen_at").alias("valid_from")
    )
    # Read backwards, the next version's start is the least so far: the greatest of the negated times.
    start = F.unix_micros("valid_from")
    ended = running_max(versions, ["contact_id"], [-start], ["_next"], [-start], before=True)
    return ended.withColumn("valid_to", F.timestamp_micros(-F.col("_next"))).drop("_next")


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per contact: each field's newest non-null value (at equal times the greatest) over the three feeds.

    The feeds are stacked and grouped once, partly before the shuffle.
    """
    rows, columns = _record_rows(spark, data_dir)
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("seen_at", c))).getField(c).alias(c) for c in columns]
    return rows.groupBy("contact_id").agg(*newest, F.max("seen_at").alias("last_seen_at"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

CONTACT_BATCH_JOIN_SQL = """
SELECT c.contact_id, c.batch_id, c.name, c.tel, t.sex, t.age
FROM contacts c JOIN contact_traits t ON c.contact_id = t.contact_id AND c.batch_id = t.batch_id"""

CONTACT_JOIN_SQL = """
SELECT c.contact_id, c.name, c.tel, t.sex, t.age
FROM contacts c JOIN contact_traits t ON c.contact_id = t.contact_id AND c.batch_id = t.batch_id
WHERE starts_with(c.tel, '186')"""

SPLIT_AND_MERGE_SQL = """
SELECT contact_id, 'male' AS sex FROM contact_traits WHERE sex = 'Boy'
UNION ALL
SELECT contact_id, 'female' AS sex FROM contact_traits WHERE sex = 'Girl'"""

_WINDOWED_SQL = """
WITH c AS (SELECT *, (epoch_us(seen_at) // 20000000) * 20 AS w FROM contacts),
t AS (SELECT *, (epoch_us(seen_at) // 20000000) * 20 AS w FROM contact_traits)
SELECT to_timestamp(c.w) AS window_start, c.contact_id, c.name, c.tel, t.sex, t.age
FROM c {how} JOIN t ON c.contact_id = t.contact_id AND c.w = t.w"""

WINDOWED_CONTACT_JOIN_SQL = _WINDOWED_SQL.format(how="INNER")
CONTACT_WINDOW_LEFT_JOIN_SQL = _WINDOWED_SQL.format(how="LEFT")

PARTITION_VALUE_COUNTS_SQL = """
SELECT batch_id, (((contact_id % 4) + 4) % 4)::INTEGER AS part, name, count(*)::BIGINT AS n
FROM contacts WHERE name IS NOT NULL GROUP BY 1, 2, 3"""

CONTACT_PROFILE_SQL = """
WITH ids AS (
  SELECT contact_id, max(seen_at) AS last_seen_at FROM (
    SELECT contact_id, seen_at FROM contacts UNION ALL SELECT contact_id, seen_at FROM contact_traits
    UNION ALL SELECT contact_id, seen_at FROM contact_places) GROUP BY contact_id)
SELECT contact_id,
  (SELECT name FROM contacts x WHERE x.contact_id = i.contact_id AND name IS NOT NULL ORDER BY seen_at DESC, name DESC LIMIT 1) AS name,
  (SELECT tel FROM contacts x WHERE x.contact_id = i.contact_id AND tel IS NOT NULL ORDER BY seen_at DESC, tel DESC LIMIT 1) AS tel,
  (SELECT sex FROM contact_traits x WHERE x.contact_id = i.contact_id AND sex IS NOT NULL ORDER BY seen_at DESC, sex DESC LIMIT 1) AS sex,
  (SELECT age FROM contact_traits x WHERE x.contact_id = i.contact_id AND age IS NOT NULL ORDER BY seen_at DESC, age DESC LIMIT 1) AS age,
  (SELECT city FROM contact_places x WHERE x.contact_id = i.contact_id AND city IS NOT NULL ORDER BY seen_at DESC, city DESC LIMIT 1) AS city,
  (SELECT country FROM contact_places x WHERE x.contact_id = i.contact_id AND country IS NOT NULL ORDER BY seen_at DESC, country DESC LIMIT 1) AS country,
  last_seen_at
FROM ids i"""

CONTACT_HISTORY_SQL = """
WITH feed AS (
  SELECT contact_id, seen_at, name, tel, NULL::VARCHAR AS sex, NULL::INTEGER AS age, NULL::VARCHAR AS city, NULL::VARCHAR AS country FROM contacts
  UNION ALL SELECT contact_id, seen_at, NULL, NULL, sex, age, NULL, NULL FROM contact_traits
  UNION ALL SELECT contact_id, seen_at, NULL, NULL, NULL, NULL, city, country FROM contact_places),
t AS (
  SELECT contact_id, seen_at, max(name) AS name, max(tel) AS tel, max(sex) AS sex, max(age) AS age, max(city) AS city, max(country) AS country
  FROM feed GROUP BY ALL),
r AS (
  SELECT contact_id, seen_at, last_value(name IGNORE NULLS) OVER w AS name, last_value(tel IGNORE NULLS) OVER w AS tel,
         last_value(sex IGNORE NULLS) OVER w AS sex, last_value(age IGNORE NULLS) OVER w AS age,
         last_value(city IGNORE NULLS) OVER w AS city, last_value(country IGNORE NULLS) OVER w AS country
  FROM t WINDOW w AS (PARTITION BY contact_id ORDER BY seen_at ROWS UNBOUNDED PRECEDING)),
p AS (
  SELECT *, lag((name, tel, sex, age, city, country)) OVER v AS earlier, row_number() OVER v AS no
  FROM r WINDOW v AS (PARTITION BY contact_id ORDER BY seen_at))
SELECT contact_id, name, tel, sex, age, city, country, seen_at AS valid_from,
       lead(seen_at) OVER (PARTITION BY contact_id ORDER BY seen_at) AS valid_to
FROM p WHERE no = 1 OR (name, tel, sex, age, city, country) IS DISTINCT FROM earlier"""

NAME_TOTALS_SQL = "SELECT name, count(*)::BIGINT AS n FROM contacts WHERE name IS NOT NULL GROUP BY name"

CONTACT_BATCH_RECONCILIATION_SQL = """
WITH c AS (SELECT DISTINCT batch_id, contact_id FROM contacts),
t AS (SELECT DISTINCT batch_id, contact_id FROM contact_traits),
found AS (
  SELECT c.batch_id, contact_id, coalesce(bool_or(t.batch_id = c.batch_id), false) AS matched,
         coalesce(max(t.batch_id) > c.batch_id, false) AS later
  FROM c LEFT JOIN t USING (contact_id) GROUP BY c.batch_id, contact_id),
left_side AS (
  SELECT batch_id, count(*) AS n_contacts, count(*) FILTER (matched) AS n_matched,
         count(*) FILTER (NOT matched AND later) AS n_late, count(*) FILTER (NOT matched AND NOT later) AS n_missing
  FROM found GROUP BY batch_id),
right_side AS (SELECT batch_id, count(*) AS n_traits FROM t GROUP BY batch_id)
SELECT batch_id, coalesce(n_contacts, 0)::BIGINT AS n_contacts, coalesce(n_traits, 0)::BIGINT AS n_traits,
       coalesce(n_matched, 0)::BIGINT AS n_matched, coalesce(n_late, 0)::BIGINT AS n_late, coalesce(n_missing, 0)::BIGINT AS n_missing
FROM left_side FULL JOIN right_side USING (batch_id)"""
