"""Request jobs that need no stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.lookups import request_map
from tributary.sources.tables import read_table


def request_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each echo request answered with its argument and three exclamation marks."""
    requests = read_table(spark, data_dir, "requests").where(F.col("method") == "echo")
    return request_map(requests, "!!!")


# Expected result as DuckDB SQL.
REQUEST_ECHO_SQL = """
SELECT request_id, args || '!!!' AS reply FROM requests WHERE method = 'echo' AND args IS NOT NULL"""
