"""Refunds set against charges, and versions of records: laws that hold however the feeds are cut."""

from __future__ import annotations

import random
from collections import deque

from pyspark.sql import functions as F

from tests.test_commits import in_files, rows_of
from tributary.operators.matching import match_oldest_first
from tributary.plans import billing, contacts
from tributary.sources.tables import read_table


def matched_by_hand(rows):
    """Two queues per key: what is open on one side waits for the other."""
    waiting, found = {}, []
    for key, place, amount in sorted((r for r in rows if r[2]), key=lambda r: r[1]):
        queue = waiting.setdefault(key, deque())
        while amount and queue and (queue[0][1] > 0) != (amount > 0):
            other, left = queue.popleft()
            part = min(abs(left), abs(amount))
            found.append((key, *((place, other) if amount > 0 else (other, place)), part))
            sign = 1 if amount > 0 else -1
            amount -= sign * part
            if abs(left) > part:
                queue.appendleft((other, left + sign * part))
        if amount:
            queue.append((place, amount))
    return sorted(found, key=str)


def test_amounts_meet_oldest_first(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["busy"] * 6 + ["a", "b", None]), k, rng.choice([None, 0, *range(-9, 10)])) for k in range(600)]
    rows += [("large", 1000, 2**63 - 1), ("large", 1001, 2**63 - 1), ("large", 1002, -(2**63)), ("alone", 1003, -5)]
    got = match_oldest_first(spark.createDataFrame(rows, "key string, place long, amount long"), ["key"], ["place"], "amount")
    assert rows_of(got.select("key", "positive.place", "negative.place", F.col("matched").cast("long"))) == matched_by_hand(rows)
    assert match_oldest_first(spark.createDataFrame([], "key string, place long, amount long"), ["key"], ["place"], "amount").isEmpty()


def test_refunds_are_given_back_once_however_the_feed_is_cut(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "charge_lines")
    ids = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    third, two_thirds = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    whole = rows_of(billing.refund_allocation(spark, odd_dir))
    assert whole
    batch = F.col("batch_id")
    folder, run_dir = f"{scratch}/feed", f"{scratch}/run"
    in_files(lines, folder, "charge_lines", [batch < third])
    early = rows_of(billing.refund_allocation(spark, folder, run_dir))
    # The job goes on where it stopped; a batch delivered again gives nothing back.
    in_files(lines, folder, "charge_lines", [(batch >= third) & (batch < two_thirds), batch < third, batch >= two_thirds])
    assert rows_of(billing.refund_allocation(spark, folder, run_dir, max_files_per_trigger=1)) == whole
    assert set(early) <= set(whole)


def test_last_versions_are_the_current_records(spark, odd_dir):
    fields = ["contact_id", "name", "tel", "sex", "age", "city", "country"]
    last = contacts.contact_history(spark, odd_dir).where("valid_to is null").select(*fields)
    assert rows_of(last) == rows_of(contacts.contact_profile(spark, odd_dir).select(*fields))
