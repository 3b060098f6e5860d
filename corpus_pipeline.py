"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept:

1. toxicity: toxic documents go;
2. exact copies: one document of each text stays;
3. near copies: one document of each group stays;
4. benchmark passages: documents that quote a test item go;
5. packing: the rest becomes sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import decontamination, exact_dedup, packing, simhash, toxicity
from tributary.llm.common import read_documents, read_raw, stored, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a tagger learnt from the labelled ones does not call toxic."""
    tagger = toxicity.train(read_documents(spark, data_dir), read_raw(spark, data_dir, "labels"))
    return toxicity.keep_clean(docs, tagger)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.keep_one_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_near_copies(docs, words=4, bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.keep_clean(docs, read_raw(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.with_checksums(packing.pack(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stage's result stored before the next reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
