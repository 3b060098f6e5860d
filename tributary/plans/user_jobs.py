"""Jobs built on user-supplied code.

Each job plugs a small piece of user logic into one of the extension points
of ``tributary.operators.user``.  The logic is deliberately simple so that
every job has a built-in counterpart to be checked against.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.user import (
    Rows,
    aggregate_groups,
    combine,
    flat_map,
    fold,
    keep_if,
    register_accumulator,
    stateful_apply,
    window_apply,
)
from tributary.plans.election import counted_ballots
from tributary.session import shuffle_partitions
from tributary.sources.tables import read_table

#: Text of the feed from which one task makes rows that repeat it.
PART_BYTES = 500_000


def split_on_spaces(sentence: str) -> list[str]:
    """Pieces between single spaces; trailing empty pieces dropped."""
    if sentence == "":
        return [""]
    pieces = sentence.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def sentence_words(rows: pd.DataFrame) -> pd.DataFrame:
    """User function for ``flat_map``: one output row per word of ``sentence``."""
    lists = rows["sentence"].map(lambda s: None if s is None else split_on_spaces(s))
    exploded = lists.explode().dropna()
    token_no = exploded.groupby(level=0).cumcount() + 1
    return pd.DataFrame({"token_no": token_no.astype("int32"), "word": exploded.astype(str)}, index=exploded.index)


def user_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence row, once per word, with the word and its position appended.

    The result repeats a sentence for each of its words, so it is many times
    larger than the feed.  The feed is dealt into parts of about ``PART_BYTES`` of
    text: files written from such a part hold each sentence once, in the
    column's dictionary, which may have up to 1 MB.
    """
    feed = read_table(spark, data_dir, "sentence_feed")
    size = feed.agg(F.sum(F.octet_length("sentence"))).first()[0] or 0
    return flat_map(
        feed.repartition(max(shuffle_partitions(spark), -(-size // PART_BYTES))), sentence_words, [T.StructField("token_no", T.IntegerType()), T.StructField("word", T.StringType())],
        in_cols=["sentence"],
    )


def mobile_186(tel: pd.Series) -> pd.Series:
    """User predicate: the phone, without spaces and a ``+86`` prefix, starts with 186."""
    cleaned = tel.str.replace(" ", "", regex=False).str.replace(r"^\+86", "", regex=True)
    return cleaned.str.startswith("186").fillna(False).astype(bool)


def user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose normalised phone starts with 186."""
    return keep_if(read_table(spark, data_dir, "contacts"), ["tel"], mobile_186)


SCORE_ACC = [
    T.StructField("total", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("max_score", T.IntegerType()),
]


def score_acc(rows: pd.DataFrame) -> pd.DataFrame:
    """Accumulator of one score row: total, one row, best score."""
    return pd.DataFrame(
        {"total": rows["score"].fillna(0).astype("int64"), "n_rows": 1, "max_score": rows["score"]}
    )


def merge_score_accs(accs: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    """Merge score accumulators per group: sums and the best score."""
    merged = accs.groupby(by, dropna=False, sort=False).agg(
        total=("total", "sum"), n_rows=("n_rows", "sum"), max_score=("max_score", "max")
    )
    return merged.reset_index()


def user_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user name: total score, rows and best score, via a mergeable aggregate."""
    scores = read_table(spark, data_dir, "scores").select("user_name", "score")
    return combine(scores, ["user_name"], score_acc, merge_score_accs, SCORE_ACC, zero={"total": 0, "n_rows": 0, "max_score": None})


FOLD_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("last_user", T.StringType()),
])


def user_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, fold the rows in stream order: running total, rows, last user."""
    scores = read_table(spark, data_dir, "scores").select("batch_id", "seq", "score", "user_name")

    def step(acc: tuple, row: dict) -> tuple:
        score = row["score"]
        return (acc[0] + (0 if pd.isna(score) else int(score)), acc[1] + 1, row["user_name"])

    return fold(
        scores, ["batch_id"], ["seq"], lambda: (0, 0, None), step,
        lambda key, acc: {"batch_id": key[0], "total": acc[0], "n_rows": acc[1], "last_user": acc[2]},
        FOLD_SCHEMA,
    )


NAME_COUNT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("n", T.LongType()),
])


def user_group_aggregator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, a user accumulator counts names and emits one row per name."""
    contacts = read_table(spark, data_dir, "contacts").select("batch_id", "name", "contact_id")

    def aggregate(acc: dict, rows: Rows) -> dict:
        for name in rows["name"]:
            if name is not None:
                acc[name] = acc.get(name, 0) + 1
        return acc

    def complete(key: tuple, acc: dict) -> list[dict]:
        return [{"batch_id": key[0], "name": name, "n": n} for name, n in acc.items()]

    return aggregate_groups(contacts, ["batch_id"], ["contact_id"], lambda _k: {}, aggregate, complete, NAME_COUNT_SCHEMA)


USER_TABLE_FUNCTION_STATEMENT = """
SELECT batch_id, name, n
FROM count_names(TABLE(SELECT batch_id, name, contact_id FROM {contacts}) PARTITION BY batch_id ORDER BY contact_id)"""


def user_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per batch and name, counted by a user's accumulator that a SQL statement calls as a table."""
    def step(acc: tuple[int | None, dict], row: Row) -> tuple[int | None, dict]:
        _, names = acc
        if row["name"] is not None:
            names[row["name"]] = names.get(row["name"], 0) + 1
        return row["batch_id"], names

    register_accumulator(
        spark, "count_names", lambda: (None, {}), step, lambda acc: ((acc[0], name, n) for name, n in acc[1].items()), NAME_COUNT_SCHEMA
    )
    return spark.sql(USER_TABLE_FUNCTION_STATEMENT, contacts=read_table(spark, data_dir, "contacts"))


WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("top_user", T.StringType()),
])


def user_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second window every 5 seconds: rows, total score, and the user
    with the highest single score (the smallest name on ties)."""
    scores = read_table(spark, data_dir, "scores").select("scored_at", "user_name", "score")

    def aggregate(acc: dict, rows: Rows) -> dict:
        acc["n"] += len(rows["score"])
        for user, score in zip(rows["user_name"], rows["score"]):
            if score is None or pd.isna(score):
                continue
            acc["total"] += int(score)
            if user is None:
                continue
            best = acc["best"]
            if best is None or score > best[0] or (score == best[0] and user < best[1]):
                acc["best"] = (score, user)
        return acc

    def complete(key: tuple, acc: dict) -> list[dict]:
        return [{
            "window_start": key[0], "window_end": key[1], "n_rows": acc["n"], "total": acc["total"],
            "top_user": None if acc["best"] is None else acc["best"][1],
        }]

    return window_apply(
        scores, "scored_at", 10, 5, lambda _k: {"n": 0, "total": 0, "best": None}, aggregate, complete, WINDOW_SCHEMA
    )


STATE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("constituency_id", T.IntegerType()),
    T.StructField("azure", T.LongType()),
    T.StructField("crimson", T.LongType()),
    T.StructField("leader", T.StringType()),
])


def tally_update(state: dict, rows: Rows) -> dict:
    """User state function: add a chunk of ballots to a constituency's tally.

    Rows are ballots (``party``) or, when an ``n`` column is present,
    pre-counted ballots per party.
    """
    parties = rows["party"]
    counts = rows.get("n") or [1] * len(parties)
    azure = crimson = 0
    for party, n in zip(parties, counts):
        if party == "Azure":
            azure += n
        elif party == "Crimson":
            crimson += n
    return {"azure": state["azure"] + azure, "crimson": state["crimson"] + crimson}


def user_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each batch a constituency appears in: its running tally and leader.

    Ballots are counted per constituency, batch and party by Spark first (with
    a map-side partial count), so the user state function sees a few rows per
    batch even for the busiest constituency.
    """
    ballots = counted_ballots(read_table(spark, data_dir, "votes")).groupBy("constituency_id", "batch_id", "party").agg(
        F.count(F.lit(1)).alias("n")
    )

    def emit(key: tuple, batch_id: int, state: dict) -> list[dict]:
        leader = "Azure" if state["azure"] > state["crimson"] else "Crimson"
        return [{"batch_id": batch_id, "constituency_id": key[0], **state, "leader": leader}]

    return stateful_apply(
        ballots, ["constituency_id"], "batch_id", lambda _k: {"azure": 0, "crimson": 0}, tally_update, emit, STATE_SCHEMA
    )
