"""Near copies of documents: SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm.common import id_and_bytes, read_documents, rows_of, stored, without_rows
from tributary.llm.components import components
from tributary.session import shuffle_partitions

BYTES = 8
SEED = 42
#: Postings up to this size are compared pair by pair, larger ones by growing components.
SMALL = 32


def fingerprint(text: bytes, words: int = 4) -> int:
    """Each bit is the majority of that bit over the hashes of all word shingles; no words give zero."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    stops = np.cumsum([len(t) + 1 for t in tokens]).tolist()
    starts = [0, *stops[:-1]]
    hashes = [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, stops[min(words, len(tokens)) - 1 :])]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, BYTES), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def posting_positions(shared: int) -> list[tuple[int, ...]]:
    """Triples of byte positions of which one lies in any ``shared`` equal positions (four or more).

    Positions fall into three circles of classes; a triple lies within a class,
    or has two positions in a class and one in the next.  Any four positions
    hold such a triple.  With fewer equal positions, each set of that size is one.
    """
    if shared < 4:
        return list(combinations(range(BYTES), shared))
    chosen = []
    for triple in combinations(range(BYTES), 3):
        classes = [p % 3 for p in triple]
        if len(set(classes)) == 1 or any(classes.count(c) == 2 and classes.count((c + 1) % 3) == 1 for c in range(3)):
            chosen.append(triple)
    return chosen


def links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Links between distinct ``fingerprint`` values at most ``bits`` apart, enough to connect all that belong together.

    Fingerprints at most ``bits`` apart share at least ``8 - bits`` of their 8
    bytes in place.  The inverted index posts a fingerprint under the values at
    sets of positions of which such a pair shares at least one.  In a posting,
    pairs that share fewer bytes in place than guaranteed are dropped, and the
    others are verified on all bits.
    """
    shared = BYTES - bits
    if shared < 1:
        raise ValueError(f"the index needs a distance below {BYTES} bits")

    def posting(number: int, positions: tuple[int, ...]) -> Column:
        values = [F.shiftright("fingerprint", 8 * p).bitwiseAND(255) for p in positions]
        key = F.lit(number).cast("long")
        for value in values:
            key = F.shiftleft(key, 8).bitwiseOR(value)
        return key

    keys = [posting(number, positions) for number, positions in enumerate(posting_positions(shared))]
    posted = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("posting"))
    ordered = posted.repartition(shuffle_partitions(fingerprints.sparkSession), "posting").sortWithinPartitions("posting")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in whole_postings(batches):
            pairs = np.unique(np.concatenate(list(linked(keys, values, shared, bits))), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].view(np.int64)), pa.array(pairs[:, 1].view(np.int64))], names=["a", "b"])

    return ordered.mapInArrow(run, "a long, b long")


def whole_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows, cut so that no posting is split."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, values = batch.column("posting").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1][0][-1] != keys[0]:
            held.append((keys[:cut], values[:cut]))
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        held.append((keys[cut:], values[cut:]))
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def near(a: np.ndarray, b: np.ndarray, shared: int, bits: int) -> np.ndarray:
    """Which pairs share enough bytes in place and differ in few enough bits."""
    difference = a ^ b
    tally = (difference.reshape(-1, 1).view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    found = np.flatnonzero(tally >= shared)
    return found[np.bitwise_count(difference[found]) <= bits]


def linked(keys: np.ndarray, values: np.ndarray, shared: int, bits: int) -> Iterator[np.ndarray]:
    yield np.zeros((0, 2), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL, sizes)
    for lag in range(1, min(SMALL, int(sizes.max()))):
        at = np.flatnonzero((keys[lag:] == keys[:-lag]) & small[lag:])
        if not len(at):
            break
        at = at[near(values[at], values[at + lag], shared, bits)]
        yield np.stack([values[at], values[at + lag]], axis=1)
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        yield from spanning(values[start : start + size], shared, bits)


def spanning(values: np.ndarray, shared: int, bits: int) -> Iterator[np.ndarray]:
    """Links that connect each component of one large posting; what is reached once is not compared again."""
    rest = values
    waiting: list[int] = []
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
        one = np.uint64(waiting.pop())
        reached = near(rest, one, shared, bits)
        if len(reached):
            yield np.stack([np.full(len(reached), one), rest[reached]], axis=1)
            waiting.extend(rest[reached].tolist())
            rest = np.delete(rest, reached)


def near_copies(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, bits: int = 4
) -> DataFrame:
    """The fingerprint of every whole text and its group of near copies.

    Columns: the id column, ``fingerprint`` (long) and ``component_id``, the
    smallest id that links of at most ``bits`` differing bits reach.

    Rows with equal fingerprints are one node of the graph, so their number does
    not matter.  Null texts and texts without words have fingerprint zero and
    link like any other.  Null ids are never the smallest; a group without any
    id has a null ``component_id``.  Repeated rows give repeated rows, an empty
    table gives no rows.  Other columns are not read.
    """
    groups = grouped_rows(df, id_col, text_col, words, bits)
    return groups.select(F.col("id").alias(id_col), "fingerprint", F.col("first.id").alias("component_id"))


def grouped_rows(df: DataFrame, id_col: str, text_col: str, words: int, bits: int) -> DataFrame:
    """For every row ``id``, ``digest`` (a hash of the text), ``fingerprint``, and ``first``, the same of its group's first row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text, words) for _, text in rows_of([batch])], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.array(values.view(np.int64))], names=["id", "digest", "fingerprint"]
            )

    schema = f"id {df.schema[id_col].dataType.simpleString()}, digest long, fingerprint long"
    texts = id_and_bytes(df, id_col, text_col, digest=F.xxhash64(text_col))
    rows = stored(texts.mapInArrow(run, schema), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest"))
    nodes = stored(rows.groupBy("fingerprint").agg(first.alias("least")), "fingerprint-nodes")
    roots = components(links(nodes, bits)).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = placed.groupBy("root").agg(F.min("least").alias("first"))
    return rows.join(placed.join(least, "root").select("fingerprint", "first"), "fingerprint")


def keep_one_of_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, bits: int = 4) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, with all its columns.

    Rows without an id stay only if no row of their group has one.  Rows that
    repeat an id and a text are one document: they stay or go together.
    """
    groups = grouped_rows(df, id_col, text_col, words, bits)
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest"))
    return without_rows(df, groups.where(~stays).select("id", "digest"), id_col, text_col)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document among its near copies."""
    groups = near_copies(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
