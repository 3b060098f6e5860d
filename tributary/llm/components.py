"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """For every linked node its component's smallest node: ``node``, ``root``.

    ``links`` has two long columns.  Each round first ties every node's larger
    neighbours, then its smaller ones, to the smallest node that it knows, until
    every component is a star.  That takes few rounds even for long chains, and
    a node's neighbours never have to meet in one place.
    """
    a, b = links.columns
    edges = stored(distinct_edges(links.select(F.col(a).alias("node"), F.col(b).alias("root"))), "links")
    state = None
    while (now := fingerprint(edges)) != state:
        state = now
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = tied(both, F.col("root") > F.col("node"))
        edges = stored(tied(edges, F.lit(True)), "links")
    return edges


def tied(edges: DataFrame, which: object) -> DataFrame:
    """The chosen neighbours (``root``) of every node, and the node itself, linked to the smallest of them all."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    moved = edges.where(which).join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return distinct_edges(moved.unionAll(smallest.toDF("node", "root")))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return edges.where("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).distinct()


def fingerprint(edges: DataFrame) -> tuple:
    hashes = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashes), F.sum(F.shiftright(hashes, 20))).first())
