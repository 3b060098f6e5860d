"""Tokenizing text with exact, reproducible rules.

Sentences are split on one literal character (a space by default) the way
``String.split`` does it on the JVM: pieces between separators are kept, even
empty ones from leading or doubled separators, while trailing empty pieces are
dropped.  An empty string is one empty piece and a string made only of
separators has none.  Nothing is lower-cased or normalised.

All of this is built from Spark expressions, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped by a JVM-style trim: every code point from U+0000 to U+0020.
CONTROL_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_like_java(c: str | Column, sep: str = " ") -> Column:
    """Array of pieces of ``c`` split on the single character ``sep``.

    Null stays null (and explodes to nothing).
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    text = _col(c)
    pattern = r"\Q" + sep + r"\E"
    trimmed = F.rtrim(text) if sep == " " else F.regexp_replace(text, "(?:" + pattern + r")+\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", empty)
        .otherwise(F.split(trimmed, pattern, -1))
    )


def token_array(c: str | Column) -> Column:
    """The tokens of a sentence: pieces between single spaces."""
    return split_like_java(c, " ")


def token_count(c: str | Column) -> Column:
    """Number of tokens of a sentence; 0 for null."""
    return F.coalesce(F.size(token_array(c)), F.lit(0)).cast("long")


def trim_control(c: str | Column) -> Column:
    """Strip leading and trailing characters U+0000..U+0020 (not U+00A0)."""
    return F.regexp_replace(_col(c), CONTROL_TRIM_PATTERN, "")


def tokenize(df: DataFrame, col: str, out: str = "word", position: str | None = None) -> DataFrame:
    """One row per token of ``col``, appended to the row's fields.

    With ``position`` set, the 1-based position of the token within its
    sentence is added under that name.
    """
    if position is None:
        return df.withColumn(out, F.explode(token_array(col)))
    return df.select("*", F.posexplode(token_array(col)).alias("_pos", out)).withColumn(
        position, (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def tokenize_clean(df: DataFrame, col: str, out: str = "word", position: str | None = None) -> DataFrame:
    """Tokens trimmed of control characters and spaces; empty ones dropped.

    ``position`` (1-based) counts only the kept tokens.
    """
    kept = F.filter(F.transform(token_array(col), lambda t: trim_control(t)), lambda t: t != "")
    if position is None:
        return df.withColumn(out, F.explode(kept))
    return df.select("*", F.posexplode(kept).alias("_pos", out)).withColumn(
        position, (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def explode_list(df: DataFrame, col: str, out: str, sep: str = ",", position: str | None = None) -> DataFrame:
    """One row per item of a ``sep``-separated list, items untrimmed."""
    items = split_like_java(col, sep)
    if position is None:
        return df.withColumn(out, F.explode(items))
    return df.select("*", F.posexplode(items).alias("_pos", out)).withColumn(
        position, (F.col("_pos") + 1).cast("int")
    ).drop("_pos")
