"""Repeated passages against a direct search for every 50-byte string."""

from __future__ import annotations

import random

import pytest

from tributary.llm import substring_dedup
from tributary.llm.substring_dedup import LENGTH


def direct(rows):
    """Kept bytes and number of removed runs, by looking up every string in a dictionary."""
    earliest = {}
    def order(i):
        return 2**63 - 1 if i is None else i
    texts = [(order(i), (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for k in range(len(text) - LENGTH + 1):
            s = text[k : k + LENGTH]
            earliest[s] = min(i, earliest.get(s, i))
    out = []
    for (i, text), (name, _) in zip(texts, rows):
        gone = bytearray(len(text))
        for k in range(len(text) - LENGTH + 1):
            if earliest[text[k : k + LENGTH]] < i:
                gone[k : k + LENGTH] = b"\1" * LENGTH
        runs = sum(b and not a for a, b in zip(b"\0" + bytes(gone), gone))
        out.append((str(name), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("block", [4_000_000, 3_000])
def test_repeats(documents, odd_rows, monkeypatch, block):
    """Invented texts with passages of about 50 bytes shared in all kinds of ways."""
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block)
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", block // 3)
    rng = random.Random(block)
    def words(n):
        return " ".join(rng.choice(["one", "two", "été", "four", "seven", "eleven"]) + str(rng.randrange(30)) for _ in range(n))
    shared = [words(n) for n in (5, 7, 9, 12, 40)]
    rows = [(k, t) for k, t in odd_rows if k not in (7, 8)]
    for k in range(200, 260):
        parts = [words(rng.randrange(12))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 2)
            parts += [passage[cut : len(passage) - rng.randrange(10)], words(rng.randrange(6))]
        rows.append((k, "".join(parts)))
    rows += [(300, "a" * 49), (301, "a" * 50), (302, "a" * 120), (303, "\0" * 60), (304, "b" + "\0" * 60), (305, "ab" * 90), (301, "a" * 50)]
    rng.shuffle(rows)
    got = substring_dedup.remove_repeats(documents(rows).repartition(3)).collect()
    assert sorted((str(r.doc_id), len(r.spans), bytes(r.kept)) for r in got) == direct(rows)


def test_empty_tables(documents):
    assert substring_dedup.remove_repeats(documents([])).collect() == []
    assert [bytes(r.kept) for r in substring_dedup.remove_repeats(documents([(1, None), (2, "x")])).collect()] in ([b"", b"x"], [b"x", b""])
