from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    # Columns whose names the operators use themselves.
    T.StructField("id", T.StringType()), T.StructField("fingerprint", T.StringType()), T.StructField("size", T.StringType()),
])


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Invented texts: null, empty, blank, non-ASCII, repeated, without id, and very long."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "delta", "Éclair", "übung", "日本", "it's", "x", "naïve!!", "été"]
    long = " ".join(rng.choice(words) for _ in range(30_000))
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (5, "on e"), (6, "Straße ΣΑΣ x y"), (None, "no id at all"),
        (7, long), (8, long), (9, "a\x00b \x1c c"), (10, "tie tie"), (11, "tie tie"), (12, "…,!? <|endoftext|>x I'LL it's 1234"),
        *((20 + k, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 200)))) for k in range(60)),
    ]
