"""Packing named counters into a map column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def counts_to_map(names_to_cols: dict[str, str | Column], default_zero: bool = True) -> Column:
    """A ``map<string, bigint>`` from counter names to counter columns."""
    parts = []
    for name, c in names_to_cols.items():
        value = F.col(c) if isinstance(c, str) else c
        if default_zero:
            value = F.coalesce(value, F.lit(0))
        parts += [F.lit(name), value.cast("bigint")]
    return F.create_map(*parts)
