"""Groups of documents whose texts are equal but for white space, by progressive refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import ROW_KEY, WHITE_SPACE, read_documents, stored, without_rows

PREFIX = 64


def without_white_space(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None
) -> DataFrame:
    """For every row: the id of the row that stays for its text, the group's size, and whether it is that row.

    Columns: the id column, ``keep_id``, ``group_size``, ``kept``, and those of
    ``carry`` (small values computed from the row, by name).  The longest
    original text stays, then the smallest id.

    A first scan keeps only the length and a hash of the first characters.
    Rows alone with both have no copy.  Only the others are read in full and
    hashed with SHA-256; groups are counted on those narrow rows, partly
    before the shuffle, so a group may hold any share of all rows.

    Null texts count as empty and empty texts are equal.  A row without id
    stays only if no row of its group has one.  Rows that repeat an id and a
    text share one result and each count in ``group_size``.  An empty table
    gives no rows.  Other columns are not read.
    """
    names = [f"carry_{name}" for name in carry or {}]
    text = without_white_space("text")
    sized = df.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        *(column.alias(name) for name, column in zip(names, (carry or {}).values())),
    ).select(
        "*", F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.length(text).alias("size"), F.xxhash64(F.left(text, F.lit(PREFIX))).alias("prefix"),
    )
    keys = stored(sized.drop("text"), "text-keys")
    shared = keys.groupBy("size", "prefix").count().where("count > 1").drop("count")
    suspects = sized.join(shared.hint("shuffle_hash"), ["size", "prefix"], "left_semi")
    hashed = stored(suspects.select("id", *names, "chars", F.sha2(text.cast("binary"), 256).alias("full")), "text-hashes")
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("unnamed"), "id"))
    groups = hashed.groupBy("full").agg(best.alias("best"), F.count("*").alias("group_size"))
    decided = hashed.join(groups, "full").select(
        "id", F.col("best.id").alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), *names,
    )
    alone = keys.join(shared, ["size", "prefix"], "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *names
    )
    return decided.unionAll(alone).toDF(id_col, "keep_id", "group_size", "kept", *(carry or {}))


def keep_one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``df`` for each text, with all its columns, whether or not ids repeat or are null.

    Lengths and hashes are taken in one scan, and groups are refined on those
    narrow rows alone: by length, hash of the first characters, then full hash.
    Texts travel once, when the rows that go are taken out.
    """
    text = without_white_space("text")
    keys = stored(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", F.xxhash64("text").alias("digest"), F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.length(text).alias("size"), F.xxhash64(F.left(text, F.lit(PREFIX))).alias("prefix"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("full"),
    ), "text-keys")
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("unnamed"), "id", "digest"))
    groups = keys.groupBy("size", "prefix", "full").agg(best.alias("best"), F.count("*").alias("rows")).where("rows > 1")
    stays = F.col("id").eqNullSafe(F.col("best.id")) & (F.col("digest") == F.col("best.digest"))
    members = stored(keys.join(groups, ["size", "prefix", "full"]).select("id", "digest", "full", stays.alias("stays")), "copies")
    # What is dropped grows with the table, so it is never broadcast.
    kept = without_rows(df, members.where("not stays").select("id", "digest").hint("shuffle_hash"), id_col, text_col)
    if members.where("stays").groupBy("full").count().where("count > 1").isEmpty():
        return kept
    return longest_of_repeats(kept, id_col, text_col)


def longest_of_repeats(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each id and text without white space."""
    digest = F.sha2(without_white_space(text_col).cast("binary"), 256)
    number = F.row_number().over(Window.partitionBy(ROW_KEY, digest).orderBy(F.length(text_col).desc_nulls_last()))
    keyed = df.withColumn(ROW_KEY, F.xxhash64(id_col)).withColumn("__number", number)
    return keyed.where("__number = 1").drop(ROW_KEY, "__number")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, and the SHA-256 of its text without white space."""
    digest = F.sha2(without_white_space("text").cast("binary"), 256)
    return exact_groups(read_documents(spark, data_dir), carry={"text_sha256": digest})
