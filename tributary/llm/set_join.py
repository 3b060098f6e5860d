"""Near copies of documents: sets of word shingles that overlap, found along randomly chosen paths."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tributary.llm.common import id_and_bytes, read_documents, rows_of, stored
from tributary.llm.components import components
from tributary.session import shuffle_partitions

#: Minwise tokens kept of every set, and independent trees grown over them.
MARKS = 128
TREES = 8
#: Nodes up to this size are compared pair by pair; larger ones branch this many steps further.
LEAF = 128
STEPS = 3
#: Sets that stand in every part of a node that is cut up.
SHARED = 16
#: Minwise tokens that two sets must share in one place to be compared after all, and how many sets of a place meet at once.
BAND = 4
PART = 512

ODD = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(11)
FACTORS = _rng.integers(0, 2**32, (MARKS, 1), dtype=np.uint32) | np.uint32(1)
OFFSETS = _rng.integers(0, 2**32, (MARKS, 1), dtype=np.uint32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: bytes, words: int) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words, in order; a text with fewer words is one run, one without any has none."""
    tokens = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    span = min(words, len(tokens))
    if not span:
        return hashes
    count = len(tokens) - span + 1
    total = np.full(count, span, np.uint64)
    for k in range(span):
        total = total * ODD + hashes[k : k + count]
    return np.unique(mixed(total))


def minwise(tokens: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``MARKS`` hash functions."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    slices = (short[start : start + 4096] for start in range(0, len(short), 4096))
    return reduce(np.minimum, ((FACTORS * part + OFFSETS).min(axis=1) for part in slices))


def branched(nodes: np.ndarray, sets: np.ndarray, marks: np.ndarray, steps: int, alike: float) -> tuple[np.ndarray, np.ndarray]:
    """Follow sets from their nodes down ``steps`` steps: the nodes reached, and the set of each.

    Every node draws one or two marks, ``1 / alike`` on average, and has a
    branch for each value there.  Sets as alike as that then share one branch on
    average, however deep the tree, while others part.
    """
    for _ in range(steps):
        draw = mixed(nodes + ODD)
        twice = np.flatnonzero((draw >> np.uint64(40)) < np.uint64((1 / alike - 1) * 2**24))
        first = draw % np.uint64(MARKS)
        second = (first[twice] + np.uint64(1) + mixed(draw[twice]) % np.uint64(MARKS - 1)) % np.uint64(MARKS)
        drawn = np.concatenate([first, second])
        nodes, sets = np.concatenate([nodes, nodes[twice]]), np.concatenate([sets, sets[twice]])
        nodes = mixed(nodes + (drawn << np.uint64(32)) + marks[sets, drawn.astype(np.int64)] + np.uint64(1))
    return nodes, sets


def sketches(df: DataFrame, id_col: str, text_col: str, words: int, alike: float) -> DataFrame:
    """For every row ``id``, ``digest`` (a hash of the text), ``size`` of its set, ``key`` (equal for equal sets, null for
    an empty one), ``marks`` (a byte of every minwise token), and ``nodes``, where the set starts in the trees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, words) for _, text in rows_of([batch])]
            least = np.array([minwise(s) if len(s) else np.zeros(MARKS, np.uint32) for s in sets]).reshape(-1, MARKS)
            roots, owners = branched(
                np.tile(np.arange(TREES, dtype=np.uint64), len(sets)), np.repeat(np.arange(len(sets)), TREES), least, 1, alike
            )
            order = np.argsort(owners, kind="stable")
            bounds = np.searchsorted(owners[order], np.arange(len(sets) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("digest"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([row.tobytes() for row in least.astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(roots[order].view(np.int64))),
            ], names=["id", "digest", "size", "key", "marks", "nodes"])

    schema = f"id {df.schema[id_col].dataType.simpleString()}, digest long, size long, key binary, marks binary, nodes array<long>"
    return id_and_bytes(df, id_col, text_col, digest=F.xxhash64(text_col)).mapInArrow(run, schema)


def marks_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, MARKS)


def leaves(sets: DataFrame, alike: float, linkable: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The small nodes of all trees, as ``node`` and ``key``, and what ``linkable`` tells of the sets that start in a large node.

    Sets that are alone in a node are left out.  Of the sets that start in large
    nodes, only those that ``linkable`` chooses stay there.  Large nodes branch on until
    they are small.  One that keeps most of its sets over several steps holds
    near copies of one text, which branching hardly parts: it is cut into random
    parts that have some sets in common.  Both part some sets that are alike;
    ``unlinked`` brings these together.
    """
    def deeper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, rows = branched(
                batch.column("node").to_numpy().view(np.uint64), np.arange(batch.num_rows), marks_of(batch.column("marks")), STEPS, alike
            )
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes.view(np.int64)), batch.column("key").take(taken), batch.column("size").take(taken)], names=["node", "key", "above"]
            )

    found, crowded = [], None
    schema = "node long, key binary, above long"
    cells = sets.select(F.explode("nodes").alias("node"), "key", F.lit(None).cast("long").alias("above"))
    while True:
        sizes = cells.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        cells = stored(cells.join(sizes, "node"), "tree-nodes")
        found.append(cells.where(F.col("size") <= LEAF).select("node", "key"))
        large = cells.where(F.col("size") > LEAF)
        if large.isEmpty():
            return reduce(DataFrame.unionAll, found), sets.select("key").limit(0) if crowded is None else crowded
        if crowded is None:
            crowded = linkable(large.select("key").distinct())
            cells = large.join(crowded.select("key"), "key").select("node", "key", F.lit(None).cast("long").alias("above"))
            continue
        dense = F.coalesce(F.col("size") > F.col("above") * alike**STEPS, F.lit(False))
        found.append(cut_up(large.where(dense)))
        cells = stored(
            large.where(~dense).join(sets.select("key", "marks"), "key").select("node", "key", "size", "marks")
            .mapInArrow(deeper, schema), "tree-nodes",
        )


def cut_up(nodes: DataFrame) -> DataFrame:
    """Random parts of large nodes, each with the node's first sets."""
    parts = F.ceil(F.col("size") / (LEAF - SHARED))
    own = nodes.select(F.xxhash64("node", F.pmod(F.xxhash64("key"), parts)).alias("node"), "key")
    first = nodes.withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy("key"))).where(F.col("rank") <= SHARED)
    everywhere = first.select("node", "key", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    return own.unionAll(everywhere.select(F.xxhash64("node", "part"), "key")).distinct()


def places(sets: DataFrame) -> DataFrame:
    """The places of every set, as ``node``: two sets share one wherever ``BAND`` neighbouring minwise tokens agree. Other columns stay."""
    rows = sets.select("*", F.explode(F.sequence(F.lit(0), F.lit(MARKS // BAND - 1))).alias("band"))
    return rows.select(*sets.drop("marks").columns, F.xxhash64("band", F.substring("marks", F.col("band") * BAND + 1, F.lit(BAND))).alias("node"))


def least_places(alike: float) -> int:
    """How many places two sets so alike share at least, but for one pair in ten million."""
    count, chance = MARKS // BAND, alike**BAND
    least, fewer = 0, (1 - chance) ** count
    while fewer <= 1e-7 and least < count:
        least += 1
        fewer += math.comb(count, least) * chance**least * (1 - chance) ** (count - least)
    return least


def with_neighbours(sets: DataFrame, alike: float) -> DataFrame:
    """The ``key`` of the sets that share enough places with others to have a link there.

    A common passage brings many sets together that have little else in common.  They
    are told apart by their minwise tokens, before their whole texts are read again.
    """
    alone = places(sets.select("key", "marks")).groupBy("node").agg(F.count("*").alias("n"), F.any_value("key").alias("key"))
    alone = alone.where("n = 1").groupBy("key").agg(F.count("*").alias("alone"))
    shared = MARKS // BAND - F.coalesce("alone", F.lit(0))
    return sets.join(alone, "key", "left").where(shared >= least_places(alike)).select("key")


def unlinked(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """Crowded sets that may belong together but are not linked yet, as ``node``, ``key`` and ``linked`` (equal for linked sets).

    Sets meet wherever ``BAND`` neighbouring minwise tokens agree; at an overlap
    of 80 % fewer than one pair in ten million agrees nowhere.  All sets of a
    place meet, part by part, except parts whose sets are all linked already.
    """
    cells = places(crowded.join(roots, "key", "left").select("key", "marks", F.xxhash64(F.coalesce("root", "key")).alias("linked")))
    several = cells.groupBy("node").agg(F.min("linked").alias("low"), F.max("linked").alias("high")).where("low != high")
    place = F.row_number().over(Window.partitionBy("node").orderBy("linked", "key"))
    cells = stored(cells.join(several.select("node"), "node").withColumn("part", F.floor((place - 1) / PART)), "unlinked")

    parts = cells.groupBy("node", "part").agg(F.min("linked").alias("low"), F.max("linked").alias("high"))
    others = parts.toDF("node", "other", "other_low", "other_high")
    meeting = parts.join(others, "node").where("part <= other and least(low, other_low) != greatest(high, other_high)")
    meeting = meeting.select("node", F.xxhash64("node", "part", "other").alias("meeting"), F.explode(F.array_distinct(F.array("part", "other"))).alias("part"))
    return meeting.join(cells, ["node", "part"]).select(F.col("meeting").alias("node"), "key", "linked")


def by_node(df: DataFrame) -> DataFrame:
    """Rows dealt by node and sorted, so that each node passes through one task in one piece."""
    return df.repartition(shuffle_partitions(df.sparkSession), "node").sortWithinPartitions("node")


def alike_at(marks: np.ndarray, at: np.ndarray, lag: int, alike: float) -> np.ndarray:
    """Which rows agree with the row ``lag`` further on in as many minwise tokens as sets so alike do, but for one pair in ten million."""
    least = math.floor(MARKS * alike - 6 * math.sqrt(MARKS * alike * (1 - alike)))
    return (marks[at] == marks[at + lag]).sum(axis=1) >= least


def may_overlap(sizes: np.ndarray, common: np.ndarray, at: np.ndarray, lag: int, alike: float) -> np.ndarray:
    """Whether sets of these sizes could overlap enough if they shared all tokens that they have in common with any set."""
    shared = np.minimum(common[at], common[at + lag])
    return shared >= (alike - 1e-9) * (sizes[at] + sizes[at + lag] - shared)


def candidates(cells: DataFrame, sets: DataFrame, alike: float) -> DataFrame:
    """Groups of sets to compare, as ``node``, ``key`` and ``linked``: those of a small node that seem alike, directly or through others.

    Sets with the same ``linked`` are linked already and are not compared.  A group is named by its members, so one that several trees find is compared
    once.  There is at most one row per set and node, however many pairs are alike.

    ``sets`` has ``key``, ``marks``, ``size`` and ``common``, the most tokens that the set can share with another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_nodes(batches):
            nodes, keys, marks = batch.column("node").to_numpy(), batch.column("key"), marks_of(batch.column("marks"))
            linked, sizes, common = (batch.column(name).to_numpy() for name in ("linked", "size", "common"))
            pairs = [np.zeros((2, 0), np.int64)]
            for lag in range(1, len(nodes)):
                together = nodes[lag:] == nodes[:-lag]
                if not together.any():
                    break
                at = np.flatnonzero(together & (linked[lag:] != linked[:-lag]))
                at = at[may_overlap(sizes, common, at, lag, alike)]
                at = at[alike_at(marks, at, lag, alike)]
                pairs.append(np.stack([at, at + lag]))
            first, second = np.concatenate(pairs, axis=1)
            group, before = np.arange(len(nodes)), None
            while before is None or (group != before).any():
                before = group.copy()
                least = np.minimum(group[first], group[second])
                np.minimum.at(group, first, least)
                np.minimum.at(group, second, least)
            members = np.unique(np.concatenate([first, second]))
            names = np.zeros(len(nodes), np.uint64)
            heads = np.frombuffer(b"".join(key[:8] for key in keys.to_pylist()), np.uint64)
            np.add.at(names, group[members], mixed(heads[members]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[group[members]].view(np.int64)), keys.take(pa.array(members)), pa.array(linked[members])], names=["node", "key", "linked"]
            )

    ordered = by_node(cells.join(sets.select("key", "marks", "size", "common"), "key").select("node", "key", "linked", "marks", "size", "common"))
    return ordered.mapInArrow(run, "node long, key binary, linked long").distinct()


def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in batches that split no node."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes = batch.column("node").to_numpy()
        cut = int(np.searchsorted(nodes, nodes[-1]))
        if cut or held and held[-1].column("node")[-1].as_py() != nodes[0]:
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def full_sets(texts: DataFrame, words: int) -> DataFrame:
    """``key`` and ``tokens``, the whole set, of texts given as ``key`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, words).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sets, pa.binary())], names=["key", "tokens"])

    return texts.select("key", "text").mapInArrow(run, "key binary, tokens binary").dropDuplicates(["key"])


def sharing(full: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``common``, how many of its tokens are in other sets too, of the sets where that is at least ``percent`` of them.

    No other set can overlap with the rest by that much, so they need not be
    compared, however many sets nearly do.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, tokens in zip(batch.column("key"), batch.column("tokens")):
                tokens = np.frombuffer(tokens.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.repeat(key, len(tokens))], names=["token", "key"])

    owners = full.mapInArrow(run, "token long, key binary").groupBy("token").agg(F.count("*").alias("n"), F.any_value("key").alias("key"))
    own = owners.where("n = 1").groupBy("key").agg(F.count("*").alias("own"))
    size = F.octet_length("tokens") / 8
    common = (F.octet_length("tokens") / 8 - F.coalesce("own", F.lit(0))).cast("long")
    return full.join(own, "key", "left").where(100 * common >= percent * size).select("key", common.alias("common"))


def confirmed(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share enough of their tokens, enough of them to connect all sets of a group that belong together.

    ``sets`` has ``key`` and ``tokens``.  Each set travels once per group that
    it is compared in, not once per pair.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, linked, sets in groups_of(batches):
            marks = np.array([minwise(tokens) for tokens in sets]).astype(np.uint8)
            _, first, place = np.unique(linked, return_index=True, return_inverse=True)
            linked = first[place]
            head = linked.tolist()
            links = []
            for lag in range(1, len(sets)):
                at = np.flatnonzero(linked[lag:] != linked[:-lag])
                for k in at[alike_at(marks, at, lag, percent / 100)].tolist():
                    a, b = root(head, k), root(head, k + lag)
                    if a != b and overlap(sets[k], sets[k + lag], percent):
                        head[a] = b
                        links.append((keys[k], keys[k + lag]))
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.binary()) for k in (0, 1)], names=["a", "b"])

    return by_node(groups.join(sets, "key").select("node", "key", "linked", "tokens")).mapInArrow(run, "a binary, b binary")


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[int], list[np.ndarray]]]:
    """The keys, what is linked already, and the sets of each group in turn."""
    node, keys, linked, sets = None, [], [], []
    for batch in batches:
        for at, key, label, tokens in zip(*(batch.column(name).to_pylist() for name in ("node", "key", "linked")), batch.column("tokens")):
            if keys and at != node:
                yield keys, linked, sets
                keys, linked, sets = [], [], []
            node = at
            keys.append(key)
            linked.append(label)
            sets.append(np.frombuffer(tokens.as_py(), np.uint64))
    if keys:
        yield keys, linked, sets


def root(head: list[int], k: int) -> int:
    while head[k] != k:
        head[k] = head[head[k]]
        k = head[k]
    return k


def overlap(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of the tokens that either has."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def overlapping_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose sets of word shingles overlap by at least ``percent`` of their union.

    Columns: the id column, ``n_shingles`` (the size of the set) and
    ``component_id``, the smallest id that such links reach.

    Equal sets are one node of the graph, so the number of copies does not
    matter.  Distinct ones are dealt into trees by randomly chosen minwise
    tokens until few are left together; those are compared, and every link is
    confirmed on the full sets.  Deep trees part some near copies, so sets that
    started among many others are then compared with all they may still be
    linked to.  Those that agree with no other in enough minwise tokens, or whose
    tokens are mostly their own, have no links there and are spared both.

    Words end at ASCII white space, and A-Z are lower-cased.  A text with fewer
    than ``words`` words is one shingle; null texts and texts without words have
    none and are alone in their group.  Null ids are never the smallest: a group
    without any id has a null ``component_id``.  Repeated rows give repeated
    rows, an empty table gives none.  Other columns are not read.
    """
    alike = percent / 100
    rows = stored(sketches(df, id_col, text_col, words, alike), "sketches")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")).alias("least")
    sets = stored(rows.where("key is not null").groupBy("key").agg(first, *(F.any_value(name).alias(name) for name in ("marks", "nodes", "size"))), "sets")

    def full(keys: DataFrame) -> DataFrame:
        chosen = sets.join(keys, "key").select("key", F.col("least.id").alias("__id"), F.col("least.digest").alias("__digest"))
        texts = id_and_bytes(df, id_col, text_col, digest=F.xxhash64(text_col))
        # The chosen texts grow with the table, so they are never broadcast.
        texts = texts.join(chosen.hint("shuffle_hash"), (F.col("digest") == F.col("__digest")) & F.col("id").eqNullSafe(F.col("__id")))
        return full_sets(texts, words)

    crowded_sets = []

    def linkable(keys: DataFrame) -> DataFrame:
        near = stored(with_neighbours(sets.join(keys, "key").select("key", "marks"), alike), "near-sets")
        crowded_sets.append(stored(full(near), "crowded-sets"))
        return stored(sharing(crowded_sets[0], percent), "linkable-sets")

    cells, crowded = leaves(sets, alike, linkable)
    groups = stored(candidates(cells.withColumn("linked", F.xxhash64("key")), sets.withColumn("common", F.col("size")), alike), "candidates")
    roots = components(confirmed(groups, full(groups.select("key").distinct()), percent)).toDF("key", "root")
    if not crowded.isEmpty():
        crowded = stored(crowded.join(sets.select("key", "marks", "size"), "key"), "crowded-marks")
        groups = stored(candidates(unlinked(crowded, roots), crowded, alike), "candidates")
        roots = components(roots.unionAll(confirmed(groups, crowded_sets[0], percent))).toDF("key", "root")

    placed = sets.select("key", "least").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = placed.groupBy("root").agg(F.min("least").alias("first"))
    placed = placed.join(smallest, "root").select("key", F.col("first.id").alias("component"))
    return rows.select("id", "size", "key").join(placed, "key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component")).alias("component_id"),
    )


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest document that it overlaps with by 85 % or more, directly or through others."""
    groups = overlapping_texts(read_documents(spark, data_dir), percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
