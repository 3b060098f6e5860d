"""Groups of overlapping texts against a comparison of every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tributary.llm import set_join


def direct_set(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def direct_groups(rows, percent):
    sets = [direct_set(text) for _, text in rows]
    label = list(range(len(rows)))
    number = {token: k for k, token in enumerate({token for tokens in sets for token in tokens})}
    held = np.zeros((len(sets), len(number)), np.float32)
    for k, tokens in enumerate(sets):
        held[k, [number[token] for token in tokens]] = 1
    shared = (held @ held.T).astype(int)
    sizes = shared.diagonal()
    linked = (shared > 0) & (100 * shared >= percent * (sizes[:, None] + sizes - shared))

    def top(k):
        while label[k] != k:
            k = label[k]
        return k

    for a, b in zip(*np.nonzero(np.tril(linked, -1))):
        label[top(a)] = top(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[top(k)] = min(i, least.get(top(k), i))
    return sorted((str(i), len(sets[k]), str(least.get(top(k)) if sets[k] else i)) for k, (i, _) in enumerate(rows))


def found_groups(df):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in df.collect())


def variants(rng, words, changes, count):
    for _ in range(count):
        copy = list(words)
        for _ in range(rng.randrange(changes + 1)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
        yield " ".join(copy)


def test_groups_match_every_pair(documents, odd_rows):
    rng = random.Random(2)
    texts = []
    for n in range(120):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(5, 150))]
        texts += variants(rng, base, max(1, len(base) // 40), rng.randrange(1, 5))
    rows = odd_rows + [(1000 + k, text) for k, text in enumerate(rng.sample(texts, len(texts)))]
    for percent in (80, 85):
        assert found_groups(set_join.overlapping_texts(documents(rows), percent=percent)) == direct_groups(rows, percent)


@pytest.mark.parametrize("changes, missed", [(2, 0), (9, 4)])
def test_large_group_of_near_copies(documents, changes, missed):
    """Nodes that branching does not part, and deep trees, which may miss a text whose only partner is at the limit."""
    rng = random.Random(changes)
    base = [f"w{k}" for k in range(300)]
    rows = [(k, text) for k, text in enumerate(variants(rng, base, changes, 900))]
    rows += [(2000 + k, " ".join(f"x{rng.randrange(500)}" for _ in range(50))) for k in range(100)]
    found, expected = found_groups(set_join.overlapping_texts(documents(rows), percent=85)), direct_groups(rows, 85)
    assert len(found) == len(expected) and len(set(found) - set(expected)) <= missed


def test_no_near_copy_at_the_limit_is_lost_in_a_large_group(documents):
    rng = random.Random(9)
    base = [f"w{k}" for k in range(300)]
    rows = [(k, text) for k, text in enumerate(variants(rng, base, 9, 1500))]
    assert found_groups(set_join.overlapping_texts(documents(rows), percent=85)) == direct_groups(rows, 85)


def test_near_copies_below_the_limit_are_not_brought_together_again(documents, monkeypatch):
    """A fifth of every text is its own, so none can overlap with another by 85 %, and no place needs to compare them all."""
    rng = random.Random(4)
    base = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(400):
        copy = list(base)
        for place in rng.sample(range(2, 298, 6), 14):
            copy[place] = f"new{k}x{place}"
        rows.append((k, " ".join(copy)))
    met = []
    monkeypatch.setattr(set_join, "unlinked", lambda crowded, *more: met.append(crowded.count()))
    assert found_groups(set_join.overlapping_texts(documents(rows), percent=85)) == direct_groups(rows, 85)
    assert met == []


def test_texts_with_a_common_passage_are_not_read_again(documents, monkeypatch):
    """Made-up texts that begin alike: the passage brings them together in large nodes, but few could overlap by 85 %."""
    rng = random.Random(6)
    passage = [f"w{k}" for k in range(80)]
    rows = [(k, " ".join(passage + [f"x{rng.randrange(10**6)}" for _ in range(160)])) for k in range(500)]
    rows += [(500 + k, rows[k][1] + " end") for k in range(20)]
    read, sharing = [], set_join.sharing
    monkeypatch.setattr(set_join, "sharing", lambda full, percent: read.append(full.count()) or sharing(full, percent))
    assert found_groups(set_join.overlapping_texts(documents(rows), percent=85)) == direct_groups(rows, 85)
    assert len(read) == 1 and 30 <= read[0] < 100


def test_places_shared_by_similar_sets():
    assert [set_join.least_places(alike) for alike in (0.3, 0.8, 0.85, 1.0)] == [0, 1, 3, 32]


def test_empty_table(documents):
    assert set_join.overlapping_texts(documents([])).collect() == []


def test_documents_of_a_feed(spark, odd_dir):
    rows = set_join.overlapping_documents(spark, odd_dir)
    assert rows.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert found_groups(rows) == direct_groups(docs, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.collect())
