"""Exact copies, near copies and benchmark passages against direct readings of their rules."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tributary.llm import decontamination, exact_dedup, simhash
from tributary.llm.components import components


def test_exact_groups(documents, odd_rows):
    rows = exact_dedup.exact_groups(documents(odd_rows)).collect()
    groups = defaultdict(list)
    for i, text in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    expected = []
    for members in groups.values():
        best = min(members)[2]
        expected += [(str(i), str(best), len(members), i == best) for _, _, i in members]
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in rows) == sorted(expected)


def test_keep_one_of_each_keeps_columns_and_one_of_repeated_rows(documents, odd_rows):
    docs = documents(odd_rows)
    kept = exact_dedup.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in odd_rows})
    assert exact_dedup.keep_one_of_each(documents([])).collect() == []


def test_no_text_is_lost_when_ids_repeat_or_are_null(documents):
    first, second, third, fourth = (" ".join(f"{name}{k}" for k in range(60)) for name in ("red", "blue", "green", "grey"))
    rows = [(1, first), (2, first), (2, second), (None, first), (None, third), (None, fourth), (3, fourth), (4, "a b"), (4, "ab")]
    docs = documents(rows)
    exact = sorted(r.text for r in exact_dedup.keep_one_of_each(docs).collect())
    assert exact == sorted([first, second, third, fourth, "a b"])
    near = sorted(r.text for r in simhash.keep_one_of_near_copies(docs).collect())
    assert near == sorted([first, second, third, fourth, "a b", "ab"])


def direct_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_components(ids, fingerprints, bits):
    label = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= bits and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {}
    for i, x in zip(ids, label):
        if i is not None:
            least[x] = min(i, least.get(x, i))
    return [least.get(x) for x in label]


def test_near_copies(documents, odd_rows):
    rng = random.Random(2)
    base = [rng.choice("abcdefghij") * rng.randrange(1, 9) for _ in range(400)]
    near = []
    for k in range(40):
        words = list(base)
        words[rng.randrange(400)] = f"changed{k}"
        near.append((100 + k, " ".join(words)))
    rows = [*odd_rows, *near]
    got = simhash.near_copies(documents(rows)).collect()
    fingerprints = [direct_fingerprint(t) for _, t in rows]
    expected = zip((str(i) for i, _ in rows), fingerprints, direct_components([i for i, _ in rows], fingerprints, 4))
    assert sorted((r.doc_id and str(r.doc_id) or "None", r.fingerprint % 2**64, r.component_id) for r in got) == sorted(expected)
    assert simhash.near_copies(documents([])).collect() == []


@pytest.mark.parametrize("bits", [3, 4, 5])
def test_links_connect_what_direct_comparison_connects(spark, bits):
    """Random fingerprints, chains of close ones, and a posting too large for pairwise comparison."""
    rng = np.random.default_rng(bits)
    values = list(rng.integers(0, 2**63, 300).tolist())
    for start in values[:20]:
        for _ in range(8):
            start ^= sum(1 << int(b) for b in rng.choice(63, bits, replace=False))
            values.append(start)
    values += [values[0] ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 40, (120, 2))]
    values = sorted(set(values))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in components(simhash.links(frame, bits)).collect()}
    assert [roots.get(v, v) for v in values] == direct_components(values, values, bits)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 300)] + [(900, 901), (5, 5)], "x long, y long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {**{k: 0 for k in range(1, 301)}, 901: 900}


def direct_passages(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for k in range(max(1, len(item) - 9) if item else 0):
            window = item[k : k + 10]
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add("" if name is None else str(name))
    return len(doc), len(hit), sorted(found)


def test_passages(spark, documents, odd_rows, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["red", "Blue", "vert", "été", "10", "日本"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(14)) for _ in range(6)]
    items = [(k, t) for k, t in enumerate(texts)] + [(10, texts[0]), (11, "alpha"), (12, None), (13, "..."), (None, "no ID"), (14, texts[1] + "x")]
    rows = [*odd_rows, (200, f"Été, start! {texts[0]}; end {texts[1]}"), (201, texts[2][3:]), (202, "alphabet"), (203, texts[0] + " " + texts[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (decontamination.AUTOMATON_BYTES, 200):
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", limit)
        got = decontamination.find_passages(documents(rows), benchmark).collect()
        found = sorted((str(r.doc_id), r.n_words, sum(b - a for a, b in r.runs), r["items"]) for r in got)
        assert found == sorted((str(i), *direct_passages(t, items)) for i, t in rows)
    spans = {r.doc_id: r.spans for r in got}
    assert [rows[-4][1].encode()[a:b].decode() for a, b in spans[200]] == texts[:2]
    assert decontamination.find_passages(documents([]), benchmark).collect() == []
    assert {r.n_words for r in decontamination.find_passages(documents([(1, "a b")]), benchmark.limit(0)).collect()} == {2}
