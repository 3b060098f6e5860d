"""Helpers shared by the training-text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import work_path
from tributary.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\f\r"
ROW_KEY = "__row_key"
#: ASCII letters in lower case and digits stay, other ASCII bytes separate words, bytes of non-ASCII characters stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with the columns that its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only the tasks it was running.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_bytes(df: DataFrame, id_col: str, text_col: str, **more: Column) -> DataFrame:
    """Only the id and the UTF-8 bytes of the text (null: empty), as ``id`` and ``text``, and ``more`` columns by name."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return df.select(F.col(id_col).alias("id"), text.alias("text"), *(column.alias(name) for name, column in more.items()))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes]]:
    """The (id, text) pairs of Arrow batches made from ``id_and_bytes``."""
    for batch in batches:
        yield from zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())


def small_batches(batches: Iterator[pa.RecordBatch], column: int | str = "text", most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``most`` characters of text, or one longer text, so that work on them stays small."""
    for batch in batches:
        start = held = 0
        for k, text in enumerate(batch.column(column)):
            size = len(text.as_py() or "")
            if held and held + size > most:
                yield batch.slice(start, k - start)
                start, held = k, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; a null id lies in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def without_rows(df: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``df``, with all their columns, whose id and xxhash64 of the text are not in the two columns of ``dropped``.

    The hash tells rows apart that repeat an id, or have none, with different texts.
    """
    gone = dropped.distinct().toDF("__gone", "__digest")
    same = df[id_col].eqNullSafe(gone["__gone"]) & (F.xxhash64(df[text_col]) == gone["__digest"])
    return df.join(gone, same, "left_anti")


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    """The Arrow type in which Spark hands over a column."""
    return df.select(column).limit(0).toArrow().schema.field(0).type


def word_edges(plain: bytes) -> np.ndarray:
    """Start and stop of every word, in turn, in a text translated with ``WORD_BYTES``."""
    filled = np.concatenate([[32], np.frombuffer(plain, np.uint8), [32]]) != 32
    return np.flatnonzero(filled[1:] != filled[:-1])


def keep_texts(df: DataFrame, text_col: str, keep: Callable[[list[bytes]], list[bool]]) -> DataFrame:
    """The rows of ``df``, with all their columns, whose text ``keep`` chooses; null texts come as empty.

    Rows stay where they are: nothing is shuffled.
    """
    place = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, place):
            texts = [(text or "").encode() for text in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(keep(texts), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, most: int, longest: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[bytes, int]]:
    """A bounded sample of labelled texts to learn from, chosen by a hash of the id.

    At most ``most`` labelled ids are taken; texts of more than ``longest``
    characters are passed over.  An id with several labels counts as 1 if any is 1.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).alias("__label"))
    chosen = known.orderBy(F.xxhash64("__id"), "__id").limit(most)
    rows = docs.join(F.broadcast(chosen), docs[id_col] == chosen["__id"]).where(
        F.coalesce(F.length(text_col), F.lit(0)) <= longest
    )
    found = rows.select("__id", F.coalesce(text_col, F.lit("")).cast("binary"), F.col("__label").cast("int")).collect()
    return [(bytes(text), label) for _, text, label in sorted(found)]
