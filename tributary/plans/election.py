"""Election jobs: count ballots per constituency and party, publish the
totals, answer constituency requests and tally leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.aggregates import category_tally
from tributary.operators.lookups import leader_tally as lead_counts
from tributary.operators.lookups import state_lookup_default
from tributary.operators.ordering import running_total
from tributary.operators.windows import tumbling_time_window
from tributary.session import tasks_for, work_path
from tributary.sources import sinks
from tributary.sources.tables import read_stream, read_table, table_path
from tributary.streaming.jobs import election_stream, read_published, sorted_intake_stream

# The two parties a ballot may name, exactly as written on a valid ballot.
PARTIES = ["Azure", "Crimson"]
COUNTERS = ["azure", "crimson"]


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "votes")


def is_countable() -> F.Column:
    """A ballot counts when it names exactly Azure or Crimson and has a constituency."""
    return F.col("party").isin(*PARTIES) & F.col("constituency_id").isNotNull()


def counted_ballots(votes: DataFrame) -> DataFrame:
    """Ballots that count, each ballot id once.

    The more ballots there are, the more tasks compare them, so the memory of one task stays the same.
    """
    return votes.where(is_countable()).repartition(tasks_for(votes), "ballot_id").dropDuplicates(["ballot_id"])


def set_aside(votes: DataFrame) -> DataFrame:
    """Ballots that cannot be counted: unknown party or no constituency."""
    return votes.where(~F.coalesce(is_countable(), F.lit(False)))


def constituency_totals(votes: DataFrame) -> DataFrame:
    """Counted ballots per constituency and party, each ballot id once."""
    return category_tally(counted_ballots(votes), ["constituency_id"], "party", PARTIES, COUNTERS)


def run_election(votes: DataFrame, rejects_path: str, totals_path: str) -> DataFrame:
    """Quarantine uncountable ballots and publish per-constituency totals."""
    set_aside(votes).write.mode("overwrite").parquet(rejects_path)
    return sinks.publish(constituency_totals(votes), totals_path)


def election(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Votes per constituency and party.

    Ballots are read as a stream: uncountable ones go to a quarantine table,
    counted ones (each ballot id once) update totals in Spark's state store,
    and each micro-batch publishes the constituencies it changed.  A restart
    from the checkpoint counts no batch twice.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "election")
    election_stream(spark, table_path(data_dir, "votes"), f"{root}/totals", f"{root}/set-aside", f"{root}/checkpoint")
    return read_published(spark, f"{root}/totals", ["constituency_id"], ["azure", "crimson"])


def vote_intake(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Control totals per batch of ballots: all rows, accepted and rejected ballots, and copies.

    The vote stream is read once.  Accepted ballots, rejected ballots and copies
    are stored apart; the totals come from what is stored.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "vote-intake")
    stream = read_stream(spark, table_path(data_dir, "votes"), "votes", max_files_per_trigger)
    sorted_intake_stream(stream, "ballot_id", is_countable(), root, f"{root}/checkpoint")
    sort = F.col("sort")
    return spark.read.parquet(f"{root}/rows").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(sort == "accepted").alias("n_accepted"),
        F.count_if(sort == "rejected").alias("n_rejected"), F.count_if(sort == "copies").alias("n_copies"),
    )


def batch_constituency_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ballots per batch, constituency and party, each ballot id once."""
    votes, keys = _votes(spark, data_dir), ["batch_id", "constituency_id"]
    # Most groups have few ballots, so there are nearly as many groups as ballots.
    ballots = counted_ballots(votes).repartition(tasks_for(votes), *keys)
    return category_tally(ballots, keys, "party", PARTIES, COUNTERS)


def constituency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming one constituency id answered with its votes per party (zeros when it has none)."""
    totals = constituency_totals(_votes(spark, data_dir))
    requests = read_table(spark, data_dir, "requests").where(F.col("method") == "constituency")
    return state_lookup_default(requests, totals, "constituency_id", {"Azure": "azure", "Crimson": "crimson"})


def leader_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many constituencies each party leads; a tie goes to Crimson."""
    return lead_counts(constituency_totals(_votes(spark, data_dir)), "azure", "crimson", "azure_leads", "crimson_leads")


def leader_tally_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per party after each batch, on the totals so far.

    Each (constituency, batch) changes the leader at most once, so the leads
    follow from per-batch changes: a new constituency adds one lead, a leader
    change moves one lead.  Summing the changes per batch and running that sum
    over batches gives the tally, without re-counting every constituency after
    every batch.
    """
    ballots = counted_ballots(_votes(spark, data_dir))
    per_batch = category_tally(ballots, ["constituency_id", "batch_id"], "party", PARTIES, COUNTERS)
    cum = running_total(per_batch, ["constituency_id"], ["batch_id"], ["_cum_a", "_cum_c"], value=["azure", "crimson"])
    prev_a = F.col("_cum_a") - F.col("azure")
    prev_c = F.col("_cum_c") - F.col("crimson")
    lead_now = F.col("_cum_a") > F.col("_cum_c")
    lead_before = prev_a > prev_c
    is_new = (prev_a + prev_c) == 0
    d_azure = (
        F.when(is_new, F.when(lead_now, 1).otherwise(0))
        .otherwise(F.when(lead_now & ~lead_before, 1).when(~lead_now & lead_before, -1).otherwise(0))
    )
    d_crimson = (
        F.when(is_new, F.when(lead_now, 0).otherwise(1))
        .otherwise(F.when(lead_now & ~lead_before, -1).when(~lead_now & lead_before, 1).otherwise(0))
    )
    changes = cum.groupBy("batch_id").agg(F.sum(d_azure).alias("_da"), F.sum(d_crimson).alias("_dc"))
    out = running_total(changes, [], ["batch_id"], ["azure_leads", "crimson_leads"], value=["_da", "_dc"])
    return out.select("batch_id", "azure_leads", "crimson_leads")


def hourly_party_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ballots per party and UTC hour of casting, for turnout curves."""
    ballots = counted_ballots(_votes(spark, data_dir))
    return tumbling_time_window(ballots, "cast_at", "1 hour", [F.count(F.lit(1)).alias("n")], keys=["party"])


def constituency_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch after which a constituency has another leader, or its first, with the totals then; a tie goes to Crimson."""
    ballots = counted_ballots(_votes(spark, data_dir))
    per_batch = category_tally(ballots, ["constituency_id", "batch_id"], "party", PARTIES, ["_a", "_c"])
    totals = running_total(per_batch, ["constituency_id"], ["batch_id"], COUNTERS, value=["_a", "_c"])
    before_a, before_c = F.col("azure") - F.col("_a"), F.col("crimson") - F.col("_c")
    leads = F.col("azure") > F.col("crimson")
    changed = (before_a + before_c == 0) | (leads != (before_a > before_c))
    leader = F.when(leads, PARTIES[0]).otherwise(PARTIES[1]).alias("leader")
    return totals.where(changed).select("constituency_id", "batch_id", leader, *COUNTERS)


# ---------------------------------------------------------------- expected results as DuckDB SQL

_COUNTED_SQL = """
WITH counted AS (
  SELECT DISTINCT ballot_id, batch_id, constituency_id, party FROM votes
  WHERE party IN ('Azure', 'Crimson') AND constituency_id IS NOT NULL),
totals AS (
  SELECT constituency_id, count_if(party = 'Azure')::BIGINT AS azure, count_if(party = 'Crimson')::BIGINT AS crimson
  FROM counted GROUP BY constituency_id)
"""

ELECTION_SQL = _COUNTED_SQL + "SELECT constituency_id, azure, crimson FROM totals"

BATCH_CONSTITUENCY_TALLY_SQL = _COUNTED_SQL + """
SELECT batch_id, constituency_id, count_if(party = 'Azure')::BIGINT AS azure, count_if(party = 'Crimson')::BIGINT AS crimson
FROM counted GROUP BY 1, 2"""

CONSTITUENCY_LOOKUP_SQL = _COUNTED_SQL + """
, req AS (
  SELECT request_id, TRY_CAST(args AS INTEGER) AS constituency_id FROM requests
  WHERE method = 'constituency' AND regexp_full_match(args, '-?[0-9]+') AND TRY_CAST(args AS INTEGER) IS NOT NULL)
SELECT request_id, constituency_id,
       MAP(['Azure', 'Crimson'], [coalesce(azure, 0), coalesce(crimson, 0)]) AS votes
FROM req LEFT JOIN totals USING (constituency_id)"""

LEADER_TALLY_SQL = _COUNTED_SQL + """
SELECT count_if(azure > crimson)::BIGINT AS azure_leads, count_if(azure <= crimson)::BIGINT AS crimson_leads FROM totals"""

LEADER_TALLY_BY_BATCH_SQL = _COUNTED_SQL + """
, per_batch AS (
  SELECT constituency_id, batch_id, count_if(party = 'Azure') AS a, count_if(party = 'Crimson') AS c
  FROM counted GROUP BY 1, 2),
cum AS (
  SELECT constituency_id, batch_id,
         sum(a) OVER (PARTITION BY constituency_id ORDER BY batch_id) AS ca,
         sum(c) OVER (PARTITION BY constituency_id ORDER BY batch_id) AS cc,
         lead(batch_id) OVER (PARTITION BY constituency_id ORDER BY batch_id) AS next_batch
  FROM per_batch),
batches AS (SELECT DISTINCT batch_id FROM per_batch)
SELECT b.batch_id, count_if(ca > cc)::BIGINT AS azure_leads, count_if(ca <= cc)::BIGINT AS crimson_leads
FROM batches b JOIN cum ON cum.batch_id <= b.batch_id AND (cum.next_batch IS NULL OR cum.next_batch > b.batch_id)
GROUP BY b.batch_id"""

CONSTITUENCY_LEAD_CHANGES_SQL = _COUNTED_SQL + """
, after AS (
  SELECT DISTINCT constituency_id, batch_id,
         count_if(party = 'Azure') OVER so_far AS azure, count_if(party = 'Crimson') OVER so_far AS crimson
  FROM counted WINDOW so_far AS (PARTITION BY constituency_id ORDER BY batch_id)),
led AS (SELECT *, CASE WHEN azure > crimson THEN 'Azure' ELSE 'Crimson' END AS leader FROM after)
SELECT constituency_id, batch_id, leader, azure::BIGINT AS azure, crimson::BIGINT AS crimson FROM led
QUALIFY leader IS DISTINCT FROM lag(leader) OVER (PARTITION BY constituency_id ORDER BY batch_id)"""

HOURLY_PARTY_VOTES_SQL = _COUNTED_SQL.replace(
    "SELECT DISTINCT ballot_id, batch_id, constituency_id, party FROM votes",
    "SELECT DISTINCT ballot_id, batch_id, constituency_id, party, cast_at FROM votes",
) + """
SELECT to_timestamp((epoch_us(cast_at) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(cast_at) // 3600000000) * 3600 + 3600) AS window_end,
       party, count(*)::BIGINT AS n
FROM counted GROUP BY 1, 2, 3"""

VOTE_INTAKE_SQL = """
WITH v AS (
  SELECT batch_id, coalesce(party IN ('Azure', 'Crimson') AND constituency_id IS NOT NULL, false) AS valid,
         row_number() OVER (PARTITION BY ballot_id) > 1 AS is_copy
  FROM votes)
SELECT batch_id, count(*)::BIGINT AS n_rows, count(*) FILTER (valid AND NOT is_copy)::BIGINT AS n_accepted,
       count(*) FILTER (NOT valid AND NOT is_copy)::BIGINT AS n_rejected, count(*) FILTER (is_copy)::BIGINT AS n_copies
FROM v GROUP BY batch_id"""
