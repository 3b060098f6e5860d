"""tributary: stream and table analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``.  The ``plans`` package wires them into the named jobs
(word counts, billing totals, the election tally, contact joins, score
windows, ...), each a function of ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
