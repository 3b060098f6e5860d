"""Toxicity, quality and text probabilities: brute-force counterparts and held-out accuracy on invented texts."""

from __future__ import annotations

import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tributary.llm import quality, toxicity
from tributary.llm.common import fold


def label_rows(spark, rows, name):
    return spark.createDataFrame(rows, f"doc_id long, {name} int")


@pytest.fixture(scope="module")
def invented():
    """Made-up texts: a third use a made-up insult, a third shout and repeat themselves."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    rows = []
    for k in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        if k % 3 == 1:
            text.insert(rng.randrange(len(text)), rng.choice(["zorgblat", "zorgblatty", "Fleemwit!"]))
        if k % 3 == 2:
            text = [w.upper() + "!!" for w in text[:10]] * 8
        rows.append((k, " ".join(text)))
    return rows


def test_chain_equals_sums_over_all_taggings():
    rng = np.random.default_rng(0)
    scores, steps = rng.normal(0, 1, (6, 1)), (1.0, 0.3, 0.7, 2.5)
    weights = {}
    for tags in product((0, 1), repeat=6):
        weights[tags] = np.exp(sum(s for s, t in zip(scores[:, 0], tags) if t)) * np.prod([steps[2 * a + b] for a, b in zip(tags, tags[1:])])
    expected = [sum(w for t, w in weights.items() if t[k]) / sum(weights.values()) for k in range(6)]
    assert np.allclose(toxicity.chain(scores, steps)[2][:, 0], expected)


def test_toxicity_on_held_out_texts(spark, documents, odd_rows, invented):
    docs = documents([*invented, *((i and i + 1000, t) for i, t in odd_rows)])
    labels = label_rows(spark, [(k, int(k % 3 == 1)) for k, _ in invented if k % 2] + [(None, 1), (5, None)], "toxic")
    tagger = toxicity.train(docs, labels)
    rows = toxicity.score(docs, tagger).collect()
    assert len(rows) == len(invented) + len(odd_rows) and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 2 == 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 1) for r in held_out]) > 0.98
    texts = dict(invented)
    found = {texts[r.doc_id].encode()[a:b].decode() for r in held_out for a, b in r.spans}
    assert {"zorgblat", "zorgblatty", "Fleemwit"} <= found and len(found) < 6
    kept = toxicity.keep_clean(docs, tagger)
    assert kept.schema == docs.schema
    assert kept.count() == sum(r.score < 0.5 for r in rows)


@pytest.mark.parametrize("labels, expected", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_toxicity_without_both_kinds_of_labels(spark, documents, labels, expected):
    docs = documents([(1, "a b"), (2, None)])
    tagger = toxicity.train(docs, label_rows(spark, labels, "toxic"))
    assert [round(r.score) for r in toxicity.score(docs, tagger).collect()] == [expected] * 2
    assert toxicity.score(documents([]), tagger).collect() == []


def test_quality_slopes_are_those_of_the_likelihood():
    rng = np.random.default_rng(1)
    shapes = {"encode": (3, 4), "encode_bias": (4,), "content": (4, 2), "gate": (4, 2), "attend": (2,), "score": (4,), "score_bias": (1,)}
    parts = {name: rng.normal(0, 1, shape) for name, shape in shapes.items()}
    scorer = quality.Scorer(np.zeros(3), np.ones(3), parts)
    x, counts, truth = rng.normal(0, 1, (7, 3)), np.array([2, 1, 4]), np.array([1.0, 0.0, 1.0])
    def likelihood():
        p = scorer.forward(x, counts)["score"]
        return (truth * np.log(p) + (1 - truth) * np.log(1 - p)).sum()
    for name, slope in scorer.slopes(x, counts, truth).items():
        for at in np.ndindex(parts[name].shape):
            parts[name][at] += 1e-5
            above = likelihood()
            parts[name][at] -= 2e-5
            assert np.isclose((above - likelihood()) / 2e-5, slope[at], atol=1e-5)
            parts[name][at] += 1e-5


def test_quality_on_held_out_texts(spark, documents, odd_rows, invented):
    docs = documents([*invented, *((i and i + 1000, t) for i, t in odd_rows)])
    scorer = quality.train(docs, label_rows(spark, [(k, int(k % 3 != 2)) for k, _ in invented if k % 2], "quality"))
    rows = quality.score(docs, scorer).collect()
    assert len(rows) == len(invented) + len(odd_rows)
    assert all(0 <= r.score <= 1 and abs(sum(r.attention) - 1) < 1e-6 for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 2 == 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 2) for r in held_out]) > 0.98
    assert quality.score(documents([]), quality.train(documents([]), label_rows(spark, [], "quality"))).collect() == []


def test_fold_of_a_row(documents):
    assert [r[0] for r in documents([(None, "x")]).select(fold("doc_id", 5)).collect()] == [0]
    assert documents([(12, "x")]).select(F.crc32(F.lit("12").cast("binary")) % 5 == fold("doc_id", 5)).first()[0]
