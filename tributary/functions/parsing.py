"""Parsing ``key<TAB>amount`` lines into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An amount: an optional sign, then ASCII digits only, up to the end of input.
AMOUNT_PATTERN = r"^[+-]?[0-9]+\z"


def _fields(line: Column, sep: str) -> Column:
    return F.split(line, r"\Q" + sep + r"\E", -1)


def amount_is_valid(line: Column, sep: str = "\t") -> Column:
    """True when ``line`` has a key, ``sep``, and a signed 64-bit integer amount.

    Further fields are ignored.  Null, padded, decimal or out-of-range amounts
    are invalid.  The result is never null.
    """
    fields = _fields(line, sep)
    amount = F.get(fields, 1)
    return F.coalesce(
        line.isNotNull()
        & (F.size(fields) >= 2)
        & amount.rlike(AMOUNT_PATTERN)
        & amount.try_cast("bigint").isNotNull(),
        F.lit(False),
    )


def parse_key_value(
    df: DataFrame,
    col: str,
    sep: str = "\t",
    key: str = "key",
    amount: str = "amount",
    keep_invalid: bool = False,
) -> DataFrame:
    """Append ``key`` (first field, unchanged) and ``amount`` (BIGINT).

    Invalid lines are dropped, unless ``keep_invalid`` is set, in which case
    they stay with a null key and amount and a ``valid`` flag of false, so that
    the caller can route them to a quarantine table.
    """
    line = F.col(col)
    fields = _fields(line, sep)
    valid = amount_is_valid(line, sep)
    out = df.withColumn("valid", valid).withColumn(
        key, F.when(F.col("valid"), F.get(fields, 0))
    ).withColumn(amount, F.when(F.col("valid"), F.get(fields, 1).try_cast("bigint")))
    if keep_invalid:
        return out
    return out.where(F.col("valid")).drop("valid")
