"""Billing jobs: parse raw charge lines, quarantine bad ones, and keep
per-phone totals under three replay modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.parsing import parse_key_value
from tributary.functions.text import split_like_java
from tributary.operators.commits import commit_batches
from tributary.operators.lookups import request_items, totals_at
from tributary.operators.matching import match_oldest_first
from tributary.operators.state import choose_attempts, replay_safe_totals
from tributary.session import work_path
from tributary.sources import sinks
from tributary.sources.tables import read_if_written, read_stream, read_table, table_path
from tributary.streaming.jobs import each_batch


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charge_lines")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """All lines with ``valid``, ``tel`` and ``amount`` (null when invalid)."""
    return parse_key_value(lines, "line", "\t", key="tel", amount="amount", keep_invalid=True)


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not a phone, a tab and a 64-bit integer amount."""
    return parsed_lines(lines).where(~F.col("valid")).select("line_id", "batch_id", "attempt", "line")


def charge_totals(lines: DataFrame, mode: str) -> DataFrame:
    """Per-phone totals of the valid lines under a replay mode.

    The attempt that counts for a batch is chosen among all its delivered
    lines, valid or not; then only valid lines contribute.
    """
    parsed = parsed_lines(lines)
    return replay_safe_totals(parsed, ["tel"], "amount", mode, record="line_id", counted=F.col("valid"))


def billing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge lines that are not a phone, a tab and a signed 64-bit amount,
    as delivered (every attempt, copies included)."""
    return rejects(_lines(spark, data_dir))


def run_billing(lines: DataFrame, rejects_path: str, totals_path: str) -> DataFrame:
    """The billing job: quarantine invalid lines, then write per-phone totals
    (first attempt of each batch only, each line once) with the last batch
    that changed them.  Returns the totals table as written."""
    rejects(lines).write.mode("overwrite").parquet(rejects_path)
    totals = charge_totals(lines, "transactional").select("tel", "total", "txid")
    return sinks.publish(totals, totals_path)


def billing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing job over the charge feed: rejects quarantined, per-phone
    totals (first attempt of each batch, each line once) written with the last
    batch that changed them."""
    return run_billing(_lines(spark, data_dir), work_path(spark, "billing-rejects"), work_path(spark, "billing-totals"))


def charge_totals_non_transactional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals when every delivery counts again: all attempts and repeated rows."""
    return charge_totals(_lines(spark, data_dir), "non_transactional").select("tel", "total")


def charge_totals_opaque(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals when a replayed batch replaces its earlier attempt (the
    last attempt counts), with the batch that last changed the phone and the
    total before it."""
    return charge_totals(_lines(spark, data_dir), "opaque").select("tel", "total", "txid", "prev_total")


def tel_total_state_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored total and batch per requested phone, ``0, 0`` for unknown phones."""
    state = billing_totals(spark, data_dir)
    requests = read_table(spark, data_dir, "requests").where(F.col("method") == "tels")
    items = requests.select(
        "request_id", F.posexplode(split_like_java("args", ",")).alias("_pos", "tel")
    ).select("request_id", (F.col("_pos") + 1).cast("int").alias("item_no"), "tel")
    joined = items.join(state, on="tel", how="left")
    return joined.select(
        "request_id", "item_no", "tel",
        F.coalesce("total", F.lit(0).cast("long")).alias("total"),
        F.coalesce("txid", F.lit(0).cast("long")).alias("txid"),
    )


def log_deliveries(lines: DataFrame, log: str, epoch: int | None = None) -> DataFrame:
    """Commit the charges of ``lines`` and return, for each of their deliveries, what it held and what its batch stores.

    A delivery is all lines of one batch and attempt, each line once.  A new
    batch is committed with its lowest attempt.  Every other delivery is a
    replay: it changes no total and gets the stored ones.
    """
    parsed = parsed_lines(lines).dropDuplicates(["batch_id", "attempt", "line_id"])
    amount = F.coalesce(F.sum(F.when(F.col("valid"), F.col("amount")).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
    deliveries = parsed.groupBy("batch_id", "attempt").agg(amount.alias("delivered"))
    first = deliveries.groupBy("batch_id").agg(F.min(F.struct("attempt", "delivered")).alias("first"))
    changes = first.select("batch_id", F.col("first.attempt").alias("committed_attempt"), F.col("first.delivered").alias("added"))
    stored = commit_batches(log, changes, epoch=epoch, number="decimal(38,0)")
    return deliveries.join(stored, "batch_id").select(
        "batch_id", "attempt", (F.col("attempt") != F.col("committed_attempt")).alias("is_replay"),
        "delivered", F.col("added").alias("committed"), "total",
    )


def charge_commit_log(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every delivery of a charge batch with its own amount, the amount that its batch was committed with, and the total then.

    The charge feed is read as a stream.  Each micro-batch commits its new
    batches in order and logs its deliveries; one repeated after a failure
    writes the same rows.  A delivery must arrive in one piece.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "charge-commits")

    def write(lines: DataFrame, epoch: int) -> None:
        log_deliveries(lines, f"{root}/log", epoch).write.mode("overwrite").parquet(f"{root}/deliveries/epoch={epoch}")

    each_batch(read_stream(spark, table_path(data_dir, "charge_lines"), "charge_lines", max_files_per_trigger), write, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/deliveries").drop("epoch")


def tel_balance_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone listed in a balance request with its balance at the moment of the request.

    The first attempt of a batch counts, each line once.
    """
    lines = choose_attempts(parsed_lines(_lines(spark, data_dir)), "transactional").where("valid")
    charges = lines.select("batch_id", "line_id", "received_at", "tel", "amount").dropDuplicates(["batch_id", "line_id"])
    requests = read_table(spark, data_dir, "requests").where(F.col("method") == "tels")
    items = request_items(requests, ",", "tel", "item_no").join(requests.select("request_id", "requested_at"), "request_id")
    return totals_at(items, charges, "tel", "requested_at", "received_at", "amount", "balance").select(
        "request_id", "item_no", "tel", "balance"
    )


def daily_billing_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance, charges, refunds and closing balance of each phone on each UTC day with a charge line.

    The first attempt of a batch counts, each line once.  Lines are summed per
    phone and day first, so the running balance orders at most one row a day.
    """
    lines = choose_attempts(parsed_lines(_lines(spark, data_dir)), "transactional").where("valid")
    counted = lines.select("batch_id", "line_id", "received_at", "tel", "amount").dropDuplicates(["batch_id", "line_id"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    daily = counted.groupBy("tel", day.alias("day")).agg(
        F.sum(F.greatest("amount", F.lit(0)).cast("decimal(28,0)")).alias("charges"),
        F.sum(F.least("amount", F.lit(0)).cast("decimal(28,0)")).alias("refunds"),
    )
    earlier = Window.partitionBy("tel").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("charges") + F.col("refunds")).over(earlier), F.lit(0)).cast("decimal(38,0)")
    return daily.withColumn("opening", opening).select(
        "tel", "day", "opening", *[F.col(c).cast("decimal(38,0)").alias(c) for c in ("charges", "refunds")],
        (F.col("opening") + F.col("charges") + F.col("refunds")).cast("decimal(38,0)").alias("closing"),
    )


def allocate_refunds(lines: DataFrame, root: str, epoch: int) -> None:
    """Set the refunds and charges of new batches, and what earlier ones left open, against each other.

    Below ``root``, ``items`` holds every charge and refund and ``allocations``
    what was given back, both by micro-batch; what is open is their difference.
    Only phones with a new line are looked at.  The same ``epoch`` again
    replaces its rows by the same ones.
    """
    spark = lines.sparkSession
    first = lines.groupBy("batch_id").agg(F.min("attempt").alias("committed_attempt"), F.lit(0).alias("added"))
    commit_batches(f"{root}/log", first, epoch=epoch)
    committed = spark.read.parquet(f"{root}/log/epoch={epoch}").select("batch_id", F.col("committed_attempt").alias("attempt"))
    valid = parsed_lines(lines).where("valid").join(committed, ["batch_id", "attempt"], "left_semi")
    new = valid.dropDuplicates(["batch_id", "line_id"]).select("tel", "batch_id", "line_id", F.col("amount").cast("decimal(38,0)").alias("amount"))
    new.write.mode("overwrite").parquet(f"{root}/items/epoch={epoch}")
    new = spark.read.schema(new.schema).parquet(f"{root}/items/epoch={epoch}")
    earlier = spark.read.parquet(f"{root}/items").where(F.col("epoch") < epoch).drop("epoch")
    given = read_if_written(spark, f"{root}/allocations")
    if given is not None:
        given = given.where(F.col("epoch") < epoch)
        part = F.col("amount").cast("decimal(38,0)")
        for side, change in (("charge", -part), ("refund", part)):
            earlier = earlier.unionByName(given.select(
                "tel", F.col(f"{side}_batch_id").alias("batch_id"), F.col(f"{side}_line_id").alias("line_id"), change.alias("amount")
            ))
    touched = earlier.join(new.select("tel").distinct(), "tel", "left_semi")
    still_open = touched.groupBy("tel", "batch_id", "line_id").agg(F.sum("amount").cast("decimal(38,0)").alias("amount"))
    found = match_oldest_first(still_open.unionByName(new), ["tel"], ["batch_id", "line_id"], "amount")
    found.select(
        "tel", F.col("negative.batch_id").alias("refund_batch_id"), F.col("negative.line_id").alias("refund_line_id"),
        F.col("positive.batch_id").alias("charge_batch_id"), F.col("positive.line_id").alias("charge_line_id"),
        F.col("matched").cast("long").alias("amount"),
    ).write.mode("overwrite").parquet(f"{root}/allocations/epoch={epoch}")


def refund_allocation(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Which charges each refund gave back, and how far: a refund takes the phone's oldest open charges first.

    What a refund has left waits for the phone's next charges.  The first
    attempt of a batch counts, each line once; batches must come in order and
    in one piece.  The feed is read as a stream.
    Called again with the same ``run_dir``, the job goes on where it stopped.
    """
    root = run_dir or work_path(spark, "refund-allocation")
    lines = read_stream(spark, table_path(data_dir, "charge_lines"), "charge_lines", max_files_per_trigger)
    each_batch(lines, lambda rows, epoch: allocate_refunds(rows, root, epoch), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/allocations").drop("epoch")


def charge_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line in which a later delivery of a charge batch differs from the batch's first one.

    ``change`` is ``changed``, ``missing`` (only the first delivery has the
    line) or ``added`` (only the later one has it).
    """
    lines = _lines(spark, data_dir).select("batch_id", "attempt", "line_id", "line").dropDuplicates(["batch_id", "attempt", "line_id"])
    attempts = lines.groupBy("batch_id").agg(F.min("attempt").alias("first"), F.collect_set("attempt").alias("attempts"))
    replayed = attempts.where(F.size("attempts") > 1)
    known = lines.join(replayed, "batch_id")
    first = known.where(F.col("attempt") == F.col("first")).select(
        "batch_id", F.explode(F.array_remove("attempts", F.col("first"))).alias("attempt"), "line_id",
        F.col("line").alias("first_line"), F.lit(True).alias("in_first"),
    )
    later = known.where(F.col("attempt") != F.col("first")).select(
        "batch_id", "attempt", "line_id", F.col("line").alias("later_line"), F.lit(True).alias("in_later")
    )
    change = F.when(F.col("in_later").isNull(), "missing").when(F.col("in_first").isNull(), "added").when(
        ~F.col("first_line").eqNullSafe(F.col("later_line")), "changed"
    )
    compared = first.join(later, ["batch_id", "attempt", "line_id"], "full").withColumn("change", change)
    return compared.where("change is not null").select("batch_id", "attempt", "line_id", "change", "first_line", "later_line")


# ---------------------------------------------------------------- expected results as DuckDB SQL

_PARSED_SQL = """
WITH f AS (SELECT *, string_split(line, chr(9)) AS fields FROM charge_lines),
p AS (
  SELECT line_id, batch_id, attempt, received_at, line, fields[1] AS tel, TRY_CAST(fields[2] AS BIGINT) AS amount,
         coalesce(line IS NOT NULL AND len(fields) >= 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
                  AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL, false) AS valid
  FROM f)
"""

BILLING_REJECTS_SQL = _PARSED_SQL + "SELECT line_id, batch_id, attempt, line FROM p WHERE NOT valid"

BILLING_TOTALS_SQL = _PARSED_SQL + """
, first_attempt AS (SELECT batch_id, min(attempt) AS attempt FROM charge_lines GROUP BY batch_id),
counted AS (SELECT DISTINCT p.batch_id, p.attempt, p.line_id, p.tel, p.amount
            FROM p JOIN first_attempt USING (batch_id, attempt) WHERE valid)
SELECT tel, sum(amount)::BIGINT AS total, max(batch_id)::BIGINT AS txid FROM counted GROUP BY tel"""

CHARGE_COMMIT_LOG_SQL = _PARSED_SQL + """
, lines AS (SELECT DISTINCT batch_id, attempt, line_id, CASE WHEN valid THEN amount ELSE 0 END::HUGEINT AS amount FROM p),
deliveries AS (SELECT batch_id, attempt, sum(amount) AS delivered FROM lines GROUP BY ALL),
commits AS (SELECT batch_id, min(attempt) AS first, arg_min(delivered, attempt) AS committed FROM deliveries GROUP BY batch_id),
totals AS (SELECT *, sum(committed) OVER (ORDER BY batch_id) AS total FROM commits)
SELECT batch_id, attempt, attempt <> first AS is_replay, delivered::DECIMAL(38,0) AS delivered,
       committed::DECIMAL(38,0) AS committed, total::DECIMAL(38,0) AS total
FROM deliveries JOIN totals USING (batch_id)"""

TEL_BALANCE_AT_REQUEST_SQL = _PARSED_SQL + """
, first_attempt AS (SELECT batch_id, min(attempt) AS attempt FROM charge_lines GROUP BY batch_id),
counted AS (SELECT DISTINCT p.batch_id, p.line_id, p.received_at, p.tel, p.amount::HUGEINT AS amount
            FROM p JOIN first_attempt USING (batch_id, attempt) WHERE valid),
req AS (
  SELECT request_id, requested_at,
         CASE WHEN args = '' THEN ['']
              WHEN rtrim(args, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(args, ','), ',') END AS items
  FROM requests WHERE method = 'tels' AND args IS NOT NULL),
item AS (SELECT request_id, requested_at, unnest(items) AS tel, unnest(range(1, len(items) + 1))::INTEGER AS item_no FROM req)
SELECT request_id, item_no, item.tel, coalesce(sum(amount), 0)::DECIMAL(38,0) AS balance
FROM item LEFT JOIN counted ON counted.tel = item.tel AND received_at <= requested_at
GROUP BY request_id, item_no, item.tel"""

REFUND_ALLOCATION_SQL = _PARSED_SQL + """
, first_attempt AS (SELECT batch_id, min(attempt) AS attempt FROM charge_lines GROUP BY batch_id),
counted AS (SELECT DISTINCT p.batch_id, p.line_id, p.tel, p.amount::HUGEINT AS amount
            FROM p JOIN first_attempt USING (batch_id, attempt) WHERE valid AND amount <> 0),
laid AS (SELECT *, sum(abs(amount)) OVER (PARTITION BY tel, amount > 0 ORDER BY batch_id, line_id) AS stop FROM counted),
s AS (SELECT *, stop - abs(amount) AS start FROM laid)
SELECT r.tel, r.batch_id AS refund_batch_id, r.line_id AS refund_line_id, c.batch_id AS charge_batch_id,
       c.line_id AS charge_line_id, (least(r.stop, c.stop) - greatest(r.start, c.start))::BIGINT AS amount
FROM s r JOIN s c ON r.tel = c.tel AND r.amount < 0 AND c.amount > 0 AND r.start < c.stop AND c.start < r.stop"""

CHARGE_REPLAY_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT batch_id, attempt, line_id, line FROM charge_lines),
a AS (SELECT DISTINCT batch_id, attempt, min(attempt) OVER (PARTITION BY batch_id) AS first FROM l),
ids AS (SELECT DISTINCT a.batch_id, a.attempt, a.first, l.line_id
        FROM a JOIN l ON l.batch_id = a.batch_id AND l.attempt IN (a.attempt, a.first) WHERE a.attempt > a.first)
SELECT i.batch_id, i.attempt, i.line_id,
       CASE WHEN y.line_id IS NULL THEN 'missing' WHEN x.line_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       x.line AS first_line, y.line AS later_line
FROM ids i LEFT JOIN l x ON x.batch_id = i.batch_id AND x.attempt = i.first AND x.line_id = i.line_id
LEFT JOIN l y ON y.batch_id = i.batch_id AND y.attempt = i.attempt AND y.line_id = i.line_id
WHERE x.line_id IS NULL OR y.line_id IS NULL OR x.line IS DISTINCT FROM y.line"""

DAILY_BILLING_STATEMENT_SQL = _PARSED_SQL + """
, first_attempt AS (SELECT batch_id, min(attempt) AS attempt FROM charge_lines GROUP BY batch_id),
counted AS (SELECT DISTINCT p.batch_id, p.line_id, p.received_at, p.tel, p.amount::HUGEINT AS amount
            FROM p JOIN first_attempt USING (batch_id, attempt) WHERE valid),
lines AS (SELECT tel, received_at::DATE AS day, amount FROM counted),
days AS (SELECT DISTINCT tel, day FROM lines)
SELECT tel, d.day, coalesce(sum(amount) FILTER (l.day < d.day), 0)::DECIMAL(38,0) AS opening,
       coalesce(sum(amount) FILTER (l.day = d.day AND amount > 0), 0)::DECIMAL(38,0) AS charges,
       coalesce(sum(amount) FILTER (l.day = d.day AND amount < 0), 0)::DECIMAL(38,0) AS refunds,
       coalesce(sum(amount) FILTER (l.day <= d.day), 0)::DECIMAL(38,0) AS closing
FROM days d JOIN lines l USING (tel) GROUP BY tel, d.day"""

CHARGE_TOTALS_NON_TRANSACTIONAL_SQL = _PARSED_SQL + """
SELECT tel, sum(amount)::BIGINT AS total FROM p WHERE valid GROUP BY tel"""

CHARGE_TOTALS_OPAQUE_SQL = _PARSED_SQL + """
, last_attempt AS (SELECT batch_id, max(attempt) AS attempt FROM charge_lines GROUP BY batch_id),
counted AS (SELECT DISTINCT p.batch_id, p.attempt, p.line_id, p.tel, p.amount
            FROM p JOIN last_attempt USING (batch_id, attempt) WHERE valid),
per_batch AS (SELECT tel, batch_id, sum(amount) AS s FROM counted GROUP BY 1, 2)
SELECT tel, sum(s)::BIGINT AS total, max(batch_id)::BIGINT AS txid,
       CASE WHEN count(*) > 1 THEN (sum(s) - arg_max(s, batch_id))::BIGINT END AS prev_total
FROM per_batch GROUP BY tel"""

TEL_TOTAL_STATE_READ_SQL = BILLING_TOTALS_SQL.replace(
    "SELECT tel, sum(amount)::BIGINT AS total, max(batch_id)::BIGINT AS txid FROM counted GROUP BY tel",
    """, state AS (SELECT tel, sum(amount)::BIGINT AS total, max(batch_id)::BIGINT AS txid FROM counted GROUP BY tel),
req AS (
  SELECT request_id,
         CASE WHEN args = '' THEN ['']
              WHEN rtrim(args, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(args, ','), ',') END AS items
  FROM requests WHERE method = 'tels' AND args IS NOT NULL),
item AS (SELECT request_id, unnest(items) AS tel, unnest(range(1, len(items) + 1))::INTEGER AS item_no FROM req)
SELECT request_id, item_no, tel, coalesce(total, 0)::BIGINT AS total, coalesce(txid, 0)::BIGINT AS txid
FROM item LEFT JOIN state USING (tel)""",
)
