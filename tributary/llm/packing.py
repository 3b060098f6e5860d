"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import arrow_type, id_and_bytes, read_documents, rows_of, tokenizer_file
from tributary.llm.encoding import read_definition, word_encoder

Piece = tuple[object, int, bytes, int]  # id, start in the document, ids, tokens of the document


class OpenWindows:
    """A fixed number of partly filled windows; pieces go where they leave the least room.

    When a piece fits nowhere and no further window may be opened, the fullest
    window is topped up with the head of the piece and given out.
    """

    def __init__(self, length: int, most: int) -> None:
        self.length, self.most = length, most
        self.windows: list[tuple[int, list[Piece]]] = []  # free tokens, pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece[2]) // 4 >= self.length:
            head, piece = cut(piece, self.length)
            yield [head]
        while size := len(piece[2]) // 4:
            fits = [w for w in self.windows if w[0] >= size]
            if fits:
                best = min(fits, key=itemgetter(0))
                self.windows.remove(best)
            elif len(self.windows) < self.most:
                best = (self.length, [])
            else:
                best = min(self.windows, key=itemgetter(0))
                self.windows.remove(best)
            head, piece = cut(piece, best[0])
            best = (best[0] - len(head[2]) // 4, [*best[1], head])
            if best[0]:
                self.windows.append(best)
            else:
                yield best[1]

    def rest(self) -> Iterator[list[Piece]]:
        """Merge what is still open: the pieces of the emptiest windows fill the fullest."""
        left = sorted(self.windows, key=itemgetter(0))
        self.windows = []
        while left:
            free, pieces = left.pop(0)
            while free and left:
                other, theirs = left.pop()
                head, tail = cut(theirs.pop(), free)
                pieces.append(head)
                free -= len(head[2]) // 4
                if tail[2]:
                    theirs.append(tail)
                if theirs:
                    left.append((other + len(head[2]) // 4, theirs))
            yield pieces


def cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    name, start, ids, total = piece
    return (name, start, ids[: 4 * tokens], total), (name, start + tokens, ids[4 * tokens :], total)


def pack(
    df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    length: int = 2048, end_id: int = 1, open_windows: int = 64,
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them into sequences of ``length`` tokens.

    One row per piece of a document: the id column, ``start`` and ``length`` in
    the document, its ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    and ``sequence_id`` and ``offset`` of its place.  Every partition packs its
    own rows in one pass and bounded memory, without a shuffle, and leaves at
    most one sequence partly filled.

    Null and empty texts give one piece with the end id alone.  Rows that
    repeat an id are packed as documents of their own.  Null ids stay null.  An
    empty table gives no rows.  Other columns are not read.
    """
    definition = read_definition(tokenizer)
    end = end_id.to_bytes(4, "little")
    id_type = df.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = word_encoder(definition), OpenWindows(length, open_windows)
        sequence = TaskContext.get().partitionId() << 33
        out: list[tuple] = []
        held = 0

        def place(pieces: list[Piece]) -> None:
            nonlocal sequence, held
            offset = 0
            for name, start, ids, total in pieces:
                out.append((name, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            held += offset
            sequence += 1

        def batch() -> pa.RecordBatch:
            nonlocal held
            columns = list(zip(*out))
            out.clear()
            held = 0
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], names=names
            )

        for name, text in rows_of(batches):
            ids = encoder.encode(text) + end
            for pieces in windows.add((name, 0, ids, len(ids) // 4)):
                place(pieces)
            if held > 2_000_000:
                yield batch()
        for pieces in windows.rest():
            place(pieces)
        if out:
            yield batch()

    rows = id_and_bytes(df, id_col, text_col)
    types = [arrow_type(rows, "id"), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of the ids of every piece."""
    return with_checksums(pack(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
