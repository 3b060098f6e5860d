"""Files of token ids: byte planes of fixed-size blocks, each compressed, with an index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import arrow_type, id_and_bytes, read_documents, rows_of, tokenizer_file
from tributary.llm.encoding import read_definition, word_encoder
from tributary.session import shuffle_partitions, work_path

BLOCK = 65_536
CHUNK = 1_000_000


def to_planes(ids: np.ndarray, level: int = 3) -> tuple[bytes, list[int]]:
    """Ids in blocks of ``BLOCK``; the bytes of equal rank of a block lie together and are compressed as one.

    Returns the planes, four a block, and where each ends.
    """
    compress = zstandard.ZstdCompressor(level=level).compress
    planes, ends, end = [], [], 0
    for start in range(0, len(ids), BLOCK):
        for plane in ids[start : start + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T:
            planes.append(compress(plane.tobytes()))
            ends.append(end := end + len(planes[-1]))
    return b"".join(planes), ends


def from_planes(planes: bytes, ends: list[int]) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    starts = [0, *ends[:-1]]
    bytes_of = [np.frombuffer(expand(planes[a:b]), np.uint8) for a, b in zip(starts, ends)]
    blocks = [np.stack(bytes_of[k : k + 4], axis=1).reshape(-1).view("<u4") for k in range(0, len(bytes_of), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(
    df: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2
) -> None:
    """Encode whole texts, end each with ``end_id`` and write the ids below ``path`` in ascending order of the id column.

    The files are Parquet, so that any file system of the cluster and Spark's
    commit protocol serve them.  A row is a chunk of whole documents: ``part``
    and ``first`` (ids before it in its part) place it, ``names`` and ``sizes``
    index its documents, ``ends`` its byte planes, ``planes`` holds the ids.
    Parts follow each other in id order.

    Null and empty texts hold the end id alone; null ids come first; rows that
    repeat an id lie side by side.  An empty table writes an empty folder.
    Other columns are not read.
    """
    definition = read_definition(tokenizer)
    end = end_id.to_bytes(4, "little")
    id_type = df.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(definition), TaskContext.get().partitionId()
        names: list = []
        texts: list[bytes] = []
        first = held = 0

        def chunk() -> pa.RecordBatch:
            nonlocal first, held
            planes, ends = to_planes(np.frombuffer(b"".join(texts), "<u4"))
            row = {"part": part, "first": first, "names": list(names), "sizes": [len(t) // 4 for t in texts], "ends": ends, "planes": planes}
            first, held = first + held, 0
            names.clear()
            texts.clear()
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for name, text in rows_of(batches):
            names.append(name)
            texts.append(encoder.encode(text) + end)
            held += len(texts[-1]) // 4
            if held >= CHUNK:
                yield chunk()
        if names:
            yield chunk()

    rows = id_and_bytes(df, id_col, text_col)
    arrow = pa.schema([
        ("part", pa.int64()), ("first", pa.int64()), ("names", pa.list_(arrow_type(rows, "id"))),
        ("sizes", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("planes", pa.binary()),
    ])
    ordered = rows.repartitionByRange(shuffle_partitions(df.sparkSession), "id").sortWithinPartitions("id")
    schema = f"part long, first long, names array<{id_type}>, sizes array<long>, ends array<long>, planes binary"
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The documents of token files: ``id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    chunks = spark.read.schema(
        f"part long, first long, names array<{id_type}>, sizes array<long>, ends array<long>, planes binary"
    ).parquet(path)
    # One row for each part, that is, for each written partition.
    totals = chunks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("part", F.coalesce(before, F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                planes, ends, sizes, first = (batch.column(c)[row].as_py() for c in ("planes", "ends", "sizes", "first"))
                ids = from_planes(planes, ends).tobytes()
                stops = np.cumsum([0, *sizes])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("names")[row].values, pa.array(first + stops[:-1]), pa.array(sizes, pa.int64()),
                     pa.array([ids[4 * a : 4 * b] for a, b in zip(stops[:-1], stops[1:])], pa.binary())],
                    names=["id", "start", "n_tokens", "ids"],
                )

    placed = chunks.join(F.broadcast(bases), "part").select(
        (F.col("base") + F.col("first")).alias("first"), "names", "sizes", "ends", "planes"
    )
    return placed.mapInArrow(run, f"id {id_type}, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files, read them back, and return place and checksum of every document."""
    path = work_path(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
