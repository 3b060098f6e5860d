"""Ranked search: the documents that best match the words of each item of a query table."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import WORD_BYTES, arrow_type, id_and_bytes, read_documents, read_raw, rows_of, stored

#: Items are searched in blocks of about this many characters, so that what every task holds of them stays small.
BLOCK = 4_000_000
#: A posting list is short if it names at most this share of a batch's documents.
SHORT = 1 / 16


def postings(docs: DataFrame, id_col: str, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """For every document with a word: ``id``, its number of words ``n``, and the listed words in it with their counts."""
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n long, terms array<int>, counts array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, terms, counts = [], [], [], []
            for at, (_, text) in enumerate(rows_of([batch])):
                words = text.translate(WORD_BYTES).split()
                if words:
                    found = Counter(map(numbers.get, words))
                    found.pop(None, None)
                    kept.append(at)
                    sizes.append(len(words))
                    terms.append(list(found))
                    counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(kept, pa.int64())), pa.array(sizes, pa.int64()),
                pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())),
            ], names=["id", "n", "terms", "counts"])

    return id_and_bytes(docs, id_col, text_col).mapInArrow(run, schema)


class PostingLists:
    """The posting lists of one batch of documents, with what each posting adds to a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, words: int) -> None:
        order = pc.sort_indices(batch.column("id")).to_numpy()
        #: Place of each document by id; documents without one come last.
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        terms = batch.column("terms").flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("terms")).to_numpy())
        length = 75 + 25 * batch.column("n").to_numpy() * documents // words
        gain = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[doc]))
        by_term = np.argsort(terms, kind="stable")
        self.docs, self.gains = doc[by_term], gain[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))
        filled = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights), np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.gains, self.starts[filled])

    def best(self, terms: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents, and their scores, among those that reach ``least``.

        The short lists are summed into accumulators, term at a time.  These
        then act as one more list with a bound of its own.  Documents are drawn
        only from lists without which ``least`` is out of reach; in the other
        lists they are looked up, and dropped once they cannot reach it.
        """
        short, lists = [], []
        for term, times in terms.items():
            one = slice(self.starts[term], self.starts[term + 1])
            if one.start < one.stop:
                entry = (self.docs[one], self.gains[one] * times, int(self.most[term]) * times)
                (short if one.stop - one.start <= SHORT * len(self.place) else lists).append(entry)
        if short:
            docs, sums = summed(short)
            full = np.argsort(-sums, kind="stable")[:k]
            seeds = sums[full]
            for other in lists:
                seeds = seeds + looked_up(other, docs[full])
            if len(seeds) == k:
                least = max(least, int(seeds.min()))
            lists.append((docs, sums, int(sums.max())))
        lists.sort(key=lambda entry: entry[2])
        reach = np.cumsum([entry[2] for entry in lists])
        drawn = int(np.searchsorted(reach, least))
        if drawn == len(lists):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs, scores = summed(lists[drawn:])
        for at in range(drawn - 1, -1, -1):
            able = scores + reach[at] >= least
            docs, scores = docs[able], scores[able]
            scores = scores + looked_up(lists[at], docs)
        able = scores >= max(least, 1)
        docs, scores = docs[able], scores[able]
        first = np.lexsort((self.place[docs], -scores))[:k]
        return docs[first], scores[first]


def summed(lists: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Every document of several lists once, in order, with the sum of its gains."""
    if len(lists) == 1:
        return lists[0][:2]
    docs, gains = np.concatenate([e[0] for e in lists]), np.concatenate([e[1] for e in lists])
    order = np.argsort(docs, kind="stable")
    docs, gains = docs[order], gains[order]
    starts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    return docs[starts], np.add.reduceat(gains, starts)


def looked_up(entry: tuple[np.ndarray, np.ndarray, int], docs: np.ndarray) -> np.ndarray:
    """What a list adds to the given documents, found by binary search."""
    at = np.minimum(np.searchsorted(entry[0], docs), len(entry[0]) - 1)
    return np.where(entry[0][at] == docs, entry[1][at], 0)


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item id, ``rank`` from 1, document id, ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z
    are lower-cased.  A word scores more the rarer it is over all documents, and
    the more often it stands in the document for the document's length; a word
    that an item repeats counts each time.  All arithmetic but the words'
    weights is in integers, so equal documents tie, and ties go by document id.

    Every task searches its own documents for all items and passes on its best
    ``k`` of each, so a common word's postings never meet in one place.  Items
    are taken in blocks of bounded size, each with a pass of its own.

    Null and empty texts have no words: such items give no rows, such documents
    are never found.  Fewer than ``k`` rows come where fewer documents share a
    word.  Documents without an id come last among equals; repeated document
    rows are documents of their own.  Rows that repeat an item's id and text
    are one item.  Empty tables give no rows.  Other columns are not read.
    """
    asked = items.select(F.col(item_col).alias("item"), F.coalesce(item_text_col, F.lit("")).cast("binary").alias("text")).distinct()
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK
    found = [
        search_block(docs, asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block), k, id_col, text_col)
        for block in range(blocks)
    ]
    result = found[0]
    for other in found[1:]:
        result = result.unionAll(other)
    return result.toDF(item_col, "rank", id_col, "score")


def search_block(docs: DataFrame, items: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents of a bounded number of items."""
    asked = [(row["item"], Counter(bytes(row["text"]).translate(WORD_BYTES).split())) for row in items.collect()]
    numbers = {word: number for number, word in enumerate(sorted({word for _, words in asked for word in words}))}
    queries = [{numbers[word]: times for word, times in words.items()} for _, words in asked]
    index = stored(postings(docs, id_col, text_col, numbers), "postings")
    documents, words = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row a word asked for
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    item_type, id_type = items.schema["item"].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    names, item_arrow, id_arrow = [item for item, _ in asked], arrow_type(items, "item"), arrow_type(docs, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = PostingLists(batch, weights, documents, words)
            for number, terms in enumerate(queries):
                held = best[number]
                at, scores = lists.best(terms, k, -held[-1][0] if len(held) == k else 0)
                if len(at):
                    ids = batch.column("id").take(pa.array(at)).to_pylist()
                    held += [(-score, i is None, i) for score, i in zip(scores.tolist(), ids)]
                    held.sort(key=in_order)
                    del held[k:]
        rows = [(number, i, -score) for number, held in enumerate(best) for score, _, i in held]
        yield pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows], pa.int32()), pa.array([names[r[0]] for r in rows], item_arrow),
            pa.array([r[1] for r in rows], id_arrow), pa.array([r[2] for r in rows], pa.int64()),
        ], names=["number", "item", "id", "score"])

    found = index.mapInArrow(run, f"number int, item {item_type}, id {id_type}, score long")
    ranked = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def in_order(entry: Sequence) -> tuple:
    score, unnamed, name = entry
    return (score, unnamed) if unnamed else (score, unnamed, name)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search(read_documents(spark, data_dir), read_raw(spark, data_dir, "benchmark"))
