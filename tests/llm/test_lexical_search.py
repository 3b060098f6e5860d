"""Ranked search against scores computed for every document and item."""

from __future__ import annotations

import math
import random
import re

import pytest

from tributary.llm import lexical_search


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def direct_search(rows, items, k):
    docs = [(i, words_of(text)) for i, text in rows]
    docs = [(i, words) for i, words in docs if words]
    total = sum(len(words) for _, words in docs)
    holding = {}
    for _, words in docs:
        for word in set(words):
            holding[word] = holding.get(word, 0) + 1
    result = []
    for item, text in set(items):
        scores = []
        for i, words in docs:
            length, score = 75 + 25 * len(words) * len(docs) // total, 0
            for word in words_of(text):
                if times := words.count(word):
                    weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[word] + 1)))
                    score += weight * (1_000_000_000 * times // (1000 * times + 12 * length))
            if score:
                scores.append((-score, i is None, i or 0))
        result += [(item, rank, None if unnamed else i, -s) for rank, (s, unnamed, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result, key=str)


ITEMS = [
    ("a", "Alpha beta, beta gamma"), ("b", "naïve x été日本 nowhere"), ("c", None), ("d", "?!"), ("e", "one"), ("e", "one"),
    (None, "tie Straße"), ("f", "the common common word"),
]


@pytest.fixture(scope="module")
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id string, text string")


@pytest.mark.parametrize("k", [3, 20])
def test_search_matches_every_score(spark, documents, odd_rows, items, k):
    rng = random.Random(8)
    rare = [f"rare{n}" for n in range(300)]
    rows = odd_rows + [
        (1000 + n, " ".join(["common", *rng.choices(["the", "word", "alpha", *rare], k=rng.randrange(1, 40))])) for n in range(700)
    ] + [(3000 - n, "the common word alpha") for n in range(50)]
    asked = ITEMS + [(f"r{n}", " ".join(rng.choices(["the", "common", "alpha", *rare], k=12))) for n in range(30)]
    found = lexical_search.search(documents(rows).repartition(3), items(asked), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == direct_search(rows, asked, k)


def test_items_in_blocks_and_small_batches(spark, documents, odd_rows, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 30)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = sorted(map(tuple, lexical_search.search(documents(odd_rows), items(ITEMS), 5).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == direct_search(odd_rows, ITEMS, 5)


def test_empty_tables(documents, odd_rows, items):
    assert lexical_search.search(documents([]), items(ITEMS)).collect() == []
    assert lexical_search.search(documents(odd_rows), items([])).collect() == []


def test_benchmark_of_a_feed(spark, odd_dir):
    rows = lexical_search.benchmark_matches(spark, odd_dir).collect()
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    asked = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").limit(6).collect()]
    chosen = {item for item, _ in asked}
    assert sorted((tuple(r) for r in rows if r.item_id in chosen), key=str) == direct_search(docs, asked, 20)
