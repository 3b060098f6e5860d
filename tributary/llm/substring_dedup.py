"""Passages that repeat an earlier document, found by sorting and merging suffixes.

Only suffixes that can share ``LENGTH`` bytes with another document are sorted:

1. Every window of ``LENGTH`` bytes is named by the byte run of ``GRAM`` bytes in
   it with the least hash (its anchor).  Equal windows have equal anchors.
   Neighbouring windows with one anchor form a stretch.
2. Anchors are compared between blocks of documents.  A stretch that an earlier
   document has too is a repeat as a whole.  If other stretches have the anchor,
   some of its windows may repeat.
3. The suffixes of those windows are sorted in each block, exchanged as
   front-coded runs and merged by loser trees.

Blocks answer and are answered in a fixed order, so only flags travel back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import id_and_bytes, read_documents, stored
from tributary.session import shuffle_partitions

LENGTH, GRAM = 50, 24
BLOCK_BYTES = 4_000_000
#: Text whose anchors are looked for at once, or one longer document; takes about 80 times as much memory.
SLICE_BYTES = 250_000
ODD = 0x9E3779B97F4A7C15
LAST = 2**63 - 1
REPEATED, OPEN = 1, 2


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def doubled(runs: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs of twice ``size`` bytes from those of ``size`` bytes."""
    return runs[:-size] * power(size) + runs[size:]


def power(exponent: int) -> np.uint64:
    return np.uint64(pow(ODD, exponent, 1 << 64))


@dataclass
class Stretches:
    """Stretches of a block: first window, number of windows, document, hashes of the anchor and of all bytes."""

    start: np.ndarray
    windows: np.ndarray
    document: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def stretches(data: np.ndarray, sizes: np.ndarray) -> Stretches:
    """The stretches of a block, found slice by slice."""
    stops = np.cumsum(sizes)
    found, first = [], 0
    while first < len(sizes) or not found:
        start = int(stops[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(stops, start + SLICE_BYTES, "right")))
        part = stretches_of_slice(data[start : stops[last - 1]], sizes[first:last])
        found.append((part.start + start, part.windows, part.document + first, part.anchor, part.content))
        first = last
    return Stretches(*map(np.concatenate, zip(*found)))


def stretches_of_slice(data: np.ndarray, sizes: np.ndarray) -> Stretches:
    none = np.zeros(0, np.int64)
    inside = np.ones(len(data), bool)
    stops = np.cumsum(sizes)
    for back in range(1, LENGTH):  # the last windows of a document would leave it
        inside[np.maximum(stops - back, stops - sizes)[sizes > 0]] = False
    if not inside.any():
        return Stretches(none, none, none, none.view(np.uint64), none.view(np.uint64))
    eight = data.astype(np.uint64) + np.uint64(1)
    for size in (1, 2, 4):
        eight = doubled(eight, size)
    sixteen = doubled(eight, 8)
    grams = mixed(sixteen[: len(eight) - 16] * power(8) + eight[16:])
    del eight
    place = np.uint64((1 << 28) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < LENGTH - GRAM + 1:
        step = min(reach, LENGTH - GRAM + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = (least & place).astype(np.int64)
    inside = inside[: len(anchors)]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1])
    start = np.flatnonzero(first)
    windows = np.add.reduceat(inside, start, dtype=np.int64)
    # Three runs of 32 bytes cover a stretch of at most 76.
    end = start + windows + LENGTH - 1 - 32
    whole = doubled(sixteen, 16)
    content = whole[start] + whole[(start + end) // 2] * power(77) + whole[end] * power(154) + windows.astype(np.uint64)
    # Anchors have small hashes; mixed again, they spread evenly over the tasks.
    anchor = mixed(grams[anchors[start]])
    return Stretches(start, windows, np.searchsorted(stops, start, "right"), anchor, mixed(content))


@dataclass
class Block:
    """Whole documents lying side by side."""

    ids: np.ndarray
    sizes: np.ndarray
    data: np.ndarray

    @staticmethod
    def read(batch: pa.RecordBatch, row: int) -> Block:
        data = zstandard.ZstdDecompressor().decompress(batch.column("data")[row].as_py())
        ids, sizes = (batch.column(name)[row].values.to_numpy(zero_copy_only=False) for name in ("ids", "sizes"))
        return Block(ids, sizes, np.frombuffer(data, np.uint8))


@dataclass
class Groups:
    """Equal items of a block as one: sorted representatives, the group of every item, its earliest document."""

    first: np.ndarray
    group: np.ndarray
    earliest: np.ndarray


def grouped(order: np.ndarray, changes: np.ndarray, ids: np.ndarray) -> Groups:
    """``order`` sorts the items, ``changes`` marks the first of each group in it, ``ids`` are their documents."""
    heads = np.flatnonzero(changes)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(changes) - 1
    return Groups(order[heads], group, np.minimum.reduceat(ids[order], heads) if len(heads) else ids[:0])


def anchor_groups(found: Stretches, ids: np.ndarray) -> Groups:
    order = np.lexsort((found.content, found.anchor))
    anchor, content = found.anchor[order], found.content[order]
    changes = np.ones(len(order), bool)
    changes[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    return grouped(order, changes, ids[found.document])


def packed(*columns: np.ndarray) -> bytes:
    """Columns of unsigned 64-bit numbers, the bytes of equal rank together, compressed."""
    planes = b"".join(np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, -1).transpose(0, 2, 1)).view("<u8")[..., 0]


def by_task(keys: np.ndarray, tasks: int) -> np.ndarray:
    """Where each task's share of sorted hashes begins, and the end."""
    bounds = np.array([(task << 64) // tasks for task in range(1, tasks)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def make_blocks(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal number, held
            data = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
            row = {"block": number, "ids": list(ids), "sizes": [len(t) for t in texts], "data": data}
            number, held = number + 1, 0
            ids.clear()
            texts.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                if held and held + len(text) > BLOCK_BYTES:
                    yield block()
                ids.append(LAST if name is None else name)
                texts.append(text)
                held += len(text)
        if ids:
            yield block()

    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("data", pa.binary())])
    rows = id_and_bytes(df, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    return stored(rows.mapInArrow(run, "block long, ids array<long>, sizes array<long>, data binary"), "text-blocks")


ASKED = "task int, block long, items binary"
ASKED_NAMES = ["task", "block", "items"]


def ask_about_anchors(tasks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.read(batch, row)
                found = stretches(block.data, block.sizes)
                groups = anchor_groups(found, block.ids)
                anchor, content = found.anchor[groups.first], found.content[groups.first] >> np.uint64(16)
                cuts = by_task(anchor, tasks)
                anchor = anchor >> np.uint64(20)
                items = [
                    packed(np.diff(anchor[a:b], prepend=np.uint64(0)), content[a:b], groups.earliest[a:b].view(np.uint64))
                    for a, b in zip(cuts, cuts[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(tasks, dtype=np.int32)), pa.array(np.full(tasks, batch.column("block")[row].as_py())), pa.array(items, pa.binary())],
                    names=ASKED_NAMES,
                )
    return run


def answers(asked: DataFrame, tasks: int, judge) -> DataFrame:
    """Bring the items of each task together; ``judge`` turns them into one array of flags for each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[int, bytes]]] = {}
        for batch in batches:
            for task, block, items in zip(*(batch.column(name).to_pylist() for name in ASKED_NAMES)):
                parts.setdefault(task, []).append((block, items))
        for task, rows in parts.items():
            flags = judge([items for _, items in rows])
            compress = zstandard.ZstdCompressor(level=1).compress
            yield pa.RecordBatch.from_arrays(
                [pa.array([task] * len(rows), pa.int32()), pa.array([block for block, _ in rows]), pa.array([compress(f.tobytes()) for f in flags], pa.binary())],
                names=ASKED_NAMES,
            )

    told = stored(asked.repartitionById(tasks, "task").mapInArrow(run, ASKED), "block-answers")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("task", "items"))), lambda x: x["items"])
    return told.groupBy("block").agg(ordered.alias("answers"))  # one item for each task


def read_answers(items: pa.Scalar) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(expand, items.as_py())), np.uint8)


def judge_anchors(parts: list[bytes]) -> list[np.ndarray]:
    columns = [unpacked(part, 3) for part in parts]
    anchor = np.concatenate([np.cumsum(c[0], dtype=np.uint64) for c in columns])
    content, document = (np.concatenate([c[k] for c in columns]) for k in (1, 2))
    flags = np.zeros(len(anchor), np.uint8)
    if len(anchor):
        order = np.lexsort((document, content, anchor))
        anchor, content, document = anchor[order], content[order], document[order]
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new_content = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
        earliest = document[new_content][np.cumsum(new_content) - 1]
        group, heads = np.cumsum(new_anchor) - 1, np.flatnonzero(new_anchor)
        several = (np.add.reduceat(new_content, heads, dtype=np.int64) > 1) & (
            np.minimum.reduceat(document, heads) != np.maximum.reduceat(document, heads)
        )
        flags[order] = np.where(document > earliest, REPEATED, np.where(several[group], OPEN, 0))
    return np.split(flags, np.cumsum([c.shape[1] for c in columns])[:-1])


@dataclass
class Suffixes:
    """The open suffixes of a block, cut to ``LENGTH`` bytes, with the windows they start."""

    window: np.ndarray
    document: np.ndarray
    text: np.ndarray
    groups: Groups
    family: np.ndarray


def open_suffixes(block: Block, found: Stretches, chosen: np.ndarray) -> Suffixes:
    counts = found.windows[chosen]
    first = np.cumsum(counts) - counts
    window = np.repeat(found.start[chosen] - first, counts) + np.arange(counts.sum())
    document = np.repeat(found.document[chosen], counts)
    views = np.lib.stride_tricks.sliding_window_view(block.data, LENGTH) if len(block.data) >= LENGTH else np.zeros((0, LENGTH), np.uint8)
    table = views[window]
    family = mixed(np.ascontiguousarray(table[:, :8]).view("<u8").ravel()) if len(window) else np.zeros(0, np.uint64)
    text = table.view(f"S{LENGTH}").ravel()
    order = np.argsort(text, kind="stable")
    ordered = text[order]
    changes = np.ones(len(order), bool)
    changes[1:] = ordered[1:] != ordered[:-1]
    return Suffixes(window, document, text, grouped(order, changes, block.ids[document]), family)


def front_coded(table: np.ndarray, documents: np.ndarray) -> bytes:
    """A sorted run: for each suffix the bytes it shares with the one before, its other bytes, and its document."""
    shared = np.zeros(len(table), np.uint8)
    if len(table) > 1:
        shared[1:] = (table[1:] != table[:-1]).argmax(axis=1)
    rest = table[np.arange(LENGTH) >= shared[:, None]]
    head = np.array([len(table)], "<u8").tobytes()
    planes = np.ascontiguousarray(documents.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return zstandard.ZstdCompressor(level=3).compress(head + shared.tobytes() + planes + rest.tobytes())


def read_run(data: bytes) -> tuple[list[int], np.ndarray, list[bytes]]:
    """The shared lengths, documents and other bytes of a run."""
    data = zstandard.ZstdDecompressor().decompress(data)
    n = int.from_bytes(data[:8], "little")
    shared = np.frombuffer(data, np.uint8, n, 8)
    documents = np.ascontiguousarray(np.frombuffer(data, np.uint8, 8 * n, 8 + n).reshape(8, n).T).view("<i8").ravel()
    stops = (8 + 9 * n + np.cumsum(LENGTH - shared.astype(np.int64))).tolist()
    return shared.tolist(), documents, [data[a:b] for a, b in zip([8 + 9 * n, *stops], stops)]


def ask_about_suffixes(tasks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.read(batch, row)
                found = stretches(block.data, block.sizes)
                suffixes = still_open(block, found, read_answers(batch.column("answers")[row]))[1]
                order, cuts = task_order(suffixes, tasks)
                table = suffixes.text[suffixes.groups.first].view(np.uint8).reshape(-1, LENGTH)
                parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
                items = [front_coded(table[part], suffixes.groups.earliest[part]) for part in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(tasks, dtype=np.int32)), pa.array(np.full(tasks, batch.column("block")[row].as_py())), pa.array(items, pa.binary())],
                    names=ASKED_NAMES,
                )
    return run


def task_order(suffixes: Suffixes, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """Representatives by task, sorted within each, and where each task's share begins.

    A task gets all suffixes of a family, those with the same first bytes.
    """
    task = (suffixes.family[suffixes.groups.first] % np.uint64(tasks)).astype(np.int64)
    return np.argsort(task, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(task, minlength=tasks))])


def still_open(block: Block, found: Stretches, flags: np.ndarray) -> tuple[np.ndarray, Suffixes]:
    """Which stretches repeat an earlier document as a whole, and the suffixes that have to be compared."""
    groups = anchor_groups(found, block.ids)
    flag, document = flags[groups.group], block.ids[found.document]
    repeated = (flag == REPEATED) | (document > groups.earliest[groups.group])
    return repeated, open_suffixes(block, found, np.flatnonzero(~repeated & (flag == OPEN)))


def merge_runs(parts: list[bytes]) -> list[np.ndarray]:
    """Merge sorted runs with a loser tree; flag suffixes that an earlier document has too.

    Every loser keeps the length of the prefix it shares with the suffix that
    beat it.  Of two candidates the one that shares more with the last winner is
    smaller; only if both share equally much are they compared.
    """
    runs = [read_run(part) for part in parts]
    flags = [np.zeros(len(run[0]), np.uint8) for run in runs]
    leaves = 1 << max(1, (len(runs) - 1).bit_length())
    text: list[bytes] = [b""] * leaves
    number = [0] * leaves  # the text as a big-endian number, in which two texts are compared at once
    place, sizes = [-1] * leaves, [len(run[0]) for run in runs] + [0] * (leaves - len(runs))
    loser, shares = [-1] * leaves, [-1] * leaves

    def following(run: int) -> int:
        """Step to the next suffix of a run; what it shares with the last one, or -1 at the end."""
        at = place[run] + 1
        if at >= sizes[run]:
            return -1
        place[run] = at
        prefixes, _, rest = runs[run]
        shared = prefixes[at]
        text[run] = suffix = text[run][:shared] + rest[at]
        number[run] = int.from_bytes(suffix)
        return shared

    def rise(run: int, shared: int, node: int, stop: int) -> tuple[int, int]:
        """Play a candidate against the losers on its way up."""
        while node > stop:
            other = shares[node]
            if other > shared:
                loser[node], run = run, loser[node]
                shares[node], shared = shared, other
            elif other == shared >= 0:
                rival = loser[node]
                mine, theirs = number[run], number[rival]
                shares[node] = LENGTH - ((mine ^ theirs).bit_length() + 7 >> 3)
                if theirs < mine:
                    loser[node], run = run, rival
            node >>= 1
        return run, shared

    waiting: dict[int, tuple[int, int]] = {}
    for leaf in range(leaves):  # a node's first comer waits, its second plays him
        run, shared, node = leaf, following(leaf), (leaf + leaves) >> 1
        while node:
            if node not in waiting:
                waiting[node] = run, shared
                break
            loser[node], shares[node] = waiting[node]
            run, shared = rise(run, shared, node, node >> 1)
            node >>= 1
    equal: list[tuple[int, int]] = []

    def close() -> None:
        if len(equal) > 1:
            earliest = min(runs[r][1][k] for r, k in equal)
            for r, k in equal:
                flags[r][k] = runs[r][1][k] > earliest

    while shared >= 0:
        if shared < LENGTH:
            close()
            equal = []
        equal.append((run, place[run]))
        run, shared = rise(run, following(run), (run + leaves) >> 1, 0)
    close()
    return flags


def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark every byte of a repeated window and cut the marked bytes out."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = Block.read(batch, row)
            found = stretches(block.data, block.sizes)
            repeated, suffixes = still_open(block, found, read_answers(batch.column("answers")[row]))
            answers = batch.column("suffix_answers")[row]
            order, _ = task_order(suffixes, len(answers))
            flags = np.zeros(len(order), np.uint8)
            flags[order] = read_answers(answers)
            groups = suffixes.groups
            again = (flags[groups.group] > 0) | (block.ids[suffixes.document] > groups.earliest[groups.group])
            edge = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(edge, found.start[repeated], 1)
            np.add.at(edge, found.start[repeated] + found.windows[repeated] + LENGTH - 1, -1)
            np.add.at(edge, suffixes.window[again], 1)
            np.add.at(edge, suffixes.window[again] + LENGTH, -1)
            marked = np.cumsum(edge)[:-1] > 0
            kept, spans, stop = [], [], 0
            for size in block.sizes.tolist():
                mine, text = marked[stop : stop + size], block.data[stop : stop + size]
                stop += size
                kept.append(text[~mine].tobytes() if mine.any() else text.tobytes())
                spans.append(np.flatnonzero(np.diff(mine, prepend=False, append=False)).reshape(-1, 2).tolist() if mine.any() else [])
            ids = pa.array(block.ids, mask=block.ids == LAST)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(block.sizes), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "spans", "kept"],
            )


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole texts without the bytes of any 50-byte string that also starts in a document with a smaller id.

    Columns: the id column (long), ``n_bytes``, ``spans`` (start and stop of every
    removed run, in bytes) and ``kept`` (the other bytes).  Strings are judged on
    the texts as given and never cross documents.

    Null texts count as empty.  A row without id counts as later than all
    others.  Rows that repeat an id do not remove each other's strings.  An
    empty table gives no rows.  Other columns are not read.
    """
    tasks = shuffle_partitions(df.sparkSession)
    blocks = make_blocks(df, id_col, text_col)
    anchors = answers(blocks.mapInArrow(ask_about_anchors(tasks), ASKED), tasks, judge_anchors)
    judged = blocks.join(anchors, "block")
    suffixes = answers(judged.mapInArrow(ask_about_suffixes(tasks), ASKED), tasks, merge_runs)
    decided = judged.join(suffixes.withColumnRenamed("answers", "suffix_answers"), "block")
    return decided.mapInArrow(remove, "id long, n_bytes long, spans array<array<long>>, kept binary").withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats earlier documents, and the SHA-256 of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
