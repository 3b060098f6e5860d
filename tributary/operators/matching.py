"""Setting amounts of one kind against amounts of the other, oldest first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordering import running_max, running_total

_NUMBER = "decimal(38,0)"


def match_oldest_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str, out: str = "matched") -> DataFrame:
    """Set the negative amounts of each key against its positive ones, both in ``order``, each up to its size.

    Columns: the keys, ``positive`` and ``negative`` (structs of the ``order``
    columns of the two rows that meet) and ``out``, the part they share, above
    0.  What finds no partner gives no row.  Zero and null amounts are passed
    over.  No two rows of a key may share a place in the order.

    Laid end to end, the positive amounts of a key cover a line, and so do the
    negative ones.  Two rows meet where their stretches overlap, and every
    overlap begins where one of the two begins.  So it is enough to know, at
    each beginning, the newest stretch of either kind: two running values, for
    which a busy key is spread over many tasks.
    """
    size = F.col(amount).cast(_NUMBER)
    sized = df.where(F.col(amount) != 0)
    laid = running_total(
        sized, keys, order, ["_positive_end", "_negative_end"], [F.greatest(size, F.lit(0)), F.greatest(-size, F.lit(0))], number=_NUMBER
    )
    positive = F.col(amount) > 0
    end = F.when(positive, F.col("_positive_end")).otherwise(F.col("_negative_end"))
    stretches = laid.select(*keys, *order, positive.alias("_positive"), end.alias("_end"), (end - F.abs(size)).cast(_NUMBER).alias("_start"))
    stretch = F.struct("_start", "_end", F.struct(*order).alias("row"))
    begins = stretches.groupBy(*keys, "_start").agg(
        F.max(F.when(F.col("_positive"), stretch)).alias("_plus"), F.max(F.when(~F.col("_positive"), stretch)).alias("_minus")
    )
    newest = running_max(begins, keys, ["_start"], ["_p", "_n"], ["_plus", "_minus"])
    # Null where one kind has not begun, which least() alone would pass over.
    both = F.when(F.col("_p").isNotNull() & F.col("_n").isNotNull(), F.least("_p._end", "_n._end") - F.col("_start"))
    return newest.withColumn(out, both.cast(_NUMBER)).where(F.col(out) > 0).select(
        *keys, F.col("_p.row").alias("positive"), F.col("_n.row").alias("negative"), out
    )
