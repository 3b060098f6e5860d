"""Benchmark passages in documents, found by one automaton over all test items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.common import WORD_BYTES, arrow_type, keep_texts, read_documents, read_raw, word_edges

#: Bytes of item text in one automaton; larger benchmarks are scanned for in several automata.
AUTOMATON_BYTES = 16_000_000

Items = list[tuple[str, bytes]]


class PassageFinder:
    """Finds every run of ``words`` consecutive item words in a text; a shorter item is one run.

    The automaton works on normalised bytes (one character each), where single
    spaces surround every word, so a match covers whole words.
    """

    def __init__(self, items: Items, words: int) -> None:
        owners: dict[str, set[str]] = defaultdict(set)
        for name, text in items:
            item = text.translate(WORD_BYTES).split()
            for start in range(max(1, len(item) - words + 1) if item else 0):
                owners[" " + b" ".join(item[start : start + words]).decode("latin-1") + " "].add(name)
        self.automaton = ahocorasick.Automaton()
        for window, names in owners.items():
            self.automaton.add_word(window, (len(window), tuple(names)))
        if owners:
            self.automaton.make_automaton()

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str], list[tuple[int, int]]]:
        """Words of the text, the runs of hit words, the items found, and the byte spans of the runs in the text."""
        plain = text.translate(WORD_BYTES)
        words = plain.split()
        names: set[str] = set()
        if not words or not len(self.automaton):
            return len(words), [], names, []
        spans: list[list[int]] = []
        for end, (size, owners) in self.automaton.iter(" " + b" ".join(words).decode("latin-1") + " "):
            names.update(owners)
            start = end + 1 - size
            while spans and start < spans[-1][1]:
                start = min(start, spans.pop()[0])
            spans.append([start, end])
        if not spans:
            return len(words), [], names, []
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        runs = [(int(a), int(b)) for a, b in np.searchsorted(starts, spans)]
        edges = word_edges(plain)
        return len(words), runs, names, [(int(edges[2 * a]), int(edges[2 * b - 1])) for a, b in runs]


_finders: dict[int, PassageFinder] = {}


def passage_finder(items: Items, words: int) -> PassageFinder:
    """The finder of this Python process; tasks of one worker share it."""
    key = hash((tuple(items), words))
    if key not in _finders:
        _finders.clear()
        _finders[key] = PassageFinder(items, words)
    return _finders[key]


def find_passages(
    df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", words: int = 10,
) -> DataFrame:
    """Benchmark passages in every whole text.

    Columns: the id column, ``n_words``, ``runs`` (first and last-plus-one word of
    every hit stretch), ``items`` (ids as text, sorted) and ``spans`` (the same
    stretches as byte offsets in the original text).

    Words are runs of digits, letters and non-ASCII characters, ASCII letters in
    lower case.  The items of one automaton are limited to ``AUTOMATON_BYTES``,
    checked before they are sent out; a larger benchmark takes more automata,
    each scanning in the same pass.

    Null texts have no words.  Items without words match nothing; a null item id
    is listed as an empty string; repeated items count once.  Repeated rows give
    repeated rows, an empty table gives no rows.  Other columns are not read.
    """
    groups = item_groups(benchmark, item_col, item_text_col)
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = arrow_type(rows, "id")
    pair = pa.list_(pa.int64())
    schema = pa.schema([
        ("id", id_type), ("n_words", pa.int64()), ("runs", pa.list_(pair)), ("items", pa.list_(pa.string())), ("spans", pa.list_(pair)),
    ])
    spark_schema = T.StructType([
        T.StructField("id", df.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(T.ArrayType(T.LongType()))), T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(0, [], set(), [])] * batch.num_rows
            for group in groups:
                finder = passage_finder(group.value, words)
                for k, text in enumerate(batch.column("text").to_pylist()):
                    n, runs, names, spans = finder.find(text or b"")
                    found[k] = n, joined(found[k][1] + runs), found[k][2] | names, joined(found[k][3] + spans)
            columns = [batch.column("id"), [f[0] for f in found], [f[1] for f in found], [sorted(f[2]) for f in found], [f[3] for f in found]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, list) else c for c, t in zip(columns, schema.types)], schema=schema)

    return rows.mapInArrow(run, spark_schema).withColumnRenamed("id", id_col)


def item_groups(benchmark: DataFrame, item_col: str, text_col: str) -> list[Broadcast]:
    """The items, sent out in groups of about ``AUTOMATON_BYTES`` of text; one group holds most benchmarks."""
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    ).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // AUTOMATON_BYTES + 1
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast(sorted(
            (row.name, bytes(row.text)) for row in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toLocalIterator()
        ))
        for part in range(parts)
    ]


def keep_clean(
    df: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", words: int = 10
) -> DataFrame:
    """The rows of ``df``, with all their columns, whose text has no benchmark passage."""
    groups = item_groups(benchmark, item_col, item_text_col)

    def clean(texts: list[bytes]) -> list[bool]:
        keep = [True] * len(texts)
        for group in groups:
            finder = passage_finder(group.value, words)
            keep = [k and not finder.find(text)[1] for k, text in zip(keep, texts)]
        return keep

    return keep_texts(df, text_col, clean)


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching stretches as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages of ten words, and the items they come from."""
    found = find_passages(read_documents(spark, data_dir), read_raw(spark, data_dir, "benchmark"))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"),
    )
