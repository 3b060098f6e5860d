"""Packing, token files and token counts against the tokenizers library itself."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tributary.llm import packing, token_counts, token_files
from tributary.llm.common import tokenizer_file
from tributary.llm.encoding import WordEncoder, read_definition

PATH = tokenizer_file("word_bpe_49k.json")


def library_ids(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_library(odd_rows):
    encoder = WordEncoder(read_definition(PATH), most=500)
    for _, text in odd_rows:
        assert np.frombuffer(encoder.encode((text or "").encode()), "<u4").tolist() == library_ids(text)


def test_encoder_holds_a_bounded_memory_of_recent_pieces():
    """Made-up texts: one frequent word among long lines without spaces."""
    encoder = WordEncoder(read_definition(PATH), most=50_000)
    for k in range(300):
        text = f"often {'语言模型' * 20}{k}"
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
        held = [len(piece) + len(ids) for memory in (encoder.known, encoder.older) for piece, ids in memory.items()]
        assert sum(held) < 110_000 and b"often" in encoder.known
    assert len(encoder.known) < 100


@pytest.mark.parametrize("pair", ["H\u0331", "J\u030c", "T\u0308", "T\u0344", "W\u030a", "Y\u030a", "T\u0591\u0308"])
def test_capitals_before_marks_that_join_only_small_letters(pair):
    for text in (pair, f"The {pair}ab, Éa I’m", f"{pair.lower()} {pair}"):
        assert np.frombuffer(ENCODER.encode(text.encode()), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aZé'sll.,!́ \n  …ßΣ1٣<|>İK"), max_size=30))
def test_word_encoder_equals_library_on_any_text(text):
    assert np.frombuffer(ENCODER.encode(text.encode()), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


ENCODER, LIBRARY = WordEncoder(read_definition(PATH)), Tokenizer.from_file(PATH)


def test_packing_keeps_every_token_once(documents, odd_rows):
    pieces = packing.pack(documents(odd_rows).coalesce(2), PATH, length=64, open_windows=3).collect()
    expected = sorted((str(i), [*library_ids(t), 1]) for i, t in odd_rows if i != 4)
    texts, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append(p)
        windows[p.sequence_id].append((p.offset, p.length))
    got = []
    for i, parts in texts.items():
        if i != 4:
            parts.sort(key=lambda p: p.start)
            ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
            assert {p.doc_tokens for p in parts} == {len(ids)}
            assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
            got.append((str(i), ids))
    assert sorted(got) == expected
    assert len(texts[4]) == 2
    sizes = []
    for places in windows.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        sizes.append(sum(n for _, n in places))
    assert max(sizes) <= 64
    assert sum(s < 64 for s in sizes) <= 2  # one for each partition


def test_packing_an_empty_table(documents):
    assert packing.pack(documents([]), PATH).collect() == []


def test_token_files_round_trip(spark, documents, odd_rows, scratch):
    path = f"{scratch}/ids"
    token_files.write_token_files(documents(odd_rows).repartition(3), path, PATH)
    rows = token_files.read_token_files(spark, path).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.id for r in rows] == sorted((i for i, _ in odd_rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    texts = dict(odd_rows)
    for r in rows:
        ids = np.array([*library_ids(texts[r.id]), 2], "<u4")
        assert r.n_tokens == len(ids) and crc32(r.ids) == crc32(ids.tobytes())


def test_token_files_of_an_empty_table(spark, documents, scratch):
    token_files.write_token_files(documents([]), f"{scratch}/none", PATH)
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []


def test_planes_round_trip_over_several_blocks():
    ids = np.random.default_rng(1).integers(0, 2**32, 150_000, np.uint32)
    planes, ends = token_files.to_planes(ids)
    assert len(ends) == 12
    assert (token_files.from_planes(planes, ends) == ids).all()


def unigram(vocabulary):
    library = Tokenizer(models.Unigram([("<unk>", -99.0), *vocabulary], 0))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    return library


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab▁", min_size=1, max_size=4), st.sampled_from([-1.0, -2.0, -3.0, -4.0]), min_size=1),
    st.text("abc ▁é", max_size=12),
)
def test_token_counts_follow_the_library_on_ties(vocabulary, text):
    vocabulary = list(vocabulary.items())
    library = unigram(vocabulary)
    counter = token_counts.PieceCounter([("<unk>", -99.0), *vocabulary])
    assert counter.count(text)[0] == len(library.encode(text).ids)


def test_token_counts_of_a_table(documents, odd_rows):
    vocabulary = token_counts.ranked_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    lowest = min(score for _, score in vocabulary)
    library = Tokenizer(models.Unigram([*vocabulary, ("￾", lowest)], len(vocabulary)))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    counts = token_counts.count_tokens(documents(odd_rows), vocabulary).collect()
    expected = sorted((str(i), len(library.encode(t or "").ids)) for i, t in odd_rows)
    assert sorted((str(r.doc_id), r.n_tokens) for r in counts) == expected
    assert token_counts.count_tokens(documents([]), vocabulary).collect() == []


@pytest.mark.parametrize("text, expected", [("", (0, 0)), ("zz", (2, 1)), ("a", (2, 1))])
def test_unknown_neighbours_are_one_piece(text, expected):
    counter = token_counts.PieceCounter([("▁", -1.0), ("b", -1.0)])
    assert counter.count(text) == expected
