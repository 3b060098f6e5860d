"""Text quality by attention-based multiple-instance learning: a document is a bag of passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import fold, id_and_bytes, labelled_texts, read_documents, read_raw, small_batches

#: Words in a passage.
PASSAGE = 64
HIDDEN, ATTENTION = 16, 8

#: Classes of bytes whose shares describe a passage.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-()", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~")
CLASS_OF = bytes(next((k for k, members in enumerate(CLASSES) if b in members), len(CLASSES)) for b in range(256))
N_FEATURES = len(CLASSES) + 6


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage of every text, and the number of passages of each text.

    Shares of byte classes, word length and its spread, distinct words, words
    equal to the one before, and the size.  A text without words is one empty
    passage.
    """
    lists = [text.split() for text in texts]
    counts = np.array([max(1, -(-len(words) // PASSAGE)) for words in lists])
    words = [word for words in lists for word in (words or [b""])]
    sizes = np.array([len(words) or 1 for words in lists])
    first = np.cumsum(sizes) - sizes
    starts = np.concatenate([np.arange(a, a + n, PASSAGE) for a, n in zip(first, sizes)])
    n_words = np.diff(np.append(starts, len(words)))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.concatenate([[0], np.cumsum(lengths)])
    kinds = np.frombuffer(b"".join(words).translate(CLASS_OF), np.uint8)
    edges = stops[np.append(starts, len(words))]
    n_bytes = np.maximum(np.diff(edges), 1)
    columns = []
    for kind in range(len(CLASSES)):
        before = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        columns.append(np.diff(before[edges]) / n_bytes)
    mean = np.add.reduceat(lengths, starts) / n_words
    spread = np.sqrt(np.maximum(np.add.reduceat(lengths**2, starts) / n_words - mean**2, 0))
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    same[starts] = False
    # Empty places repeat the passage's first word, so they add no distinct one.
    places = np.minimum(starts[:, None] + np.arange(PASSAGE), len(words) - 1)
    table = np.where(np.arange(PASSAGE) < n_words[:, None], hashes[places], hashes[starts][:, None])
    table.sort(axis=1)
    distinct = 1 + (table[:, 1:] != table[:, :-1]).sum(axis=1)
    columns += [np.log1p(mean), np.log1p(spread), distinct / n_words, np.add.reduceat(same, starts, dtype=np.int64) / n_words, np.log1p(n_words), (n_bytes == 1).astype(float)]
    return np.stack(columns, axis=1), counts


@dataclass
class Scorer:
    """Encodes passages, weighs them by gated attention and scores their weighted sum."""

    centre: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.parts, np.cumsum(counts) - counts
        x = np.clip((passages - self.centre) / self.scale, -8, 8)
        coded = np.tanh(x @ p["encode"] + p["encode_bias"])
        content, gate = np.tanh(coded @ p["content"]), sigmoid(coded @ p["gate"])
        weight = (content * gate) @ p["attend"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), counts))
        weight /= np.repeat(np.add.reduceat(weight, starts), counts)
        bag = np.add.reduceat(coded * weight[:, None], starts)
        return {"x": x, "coded": coded, "content": content, "gate": gate, "weight": weight, "bag": bag, "score": sigmoid(bag @ p["score"] + p["score_bias"])}

    def slopes(self, passages: np.ndarray, counts: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """The direction of rising likelihood of the labels for every part."""
        p, f = self.parts, self.forward(passages, counts)
        starts = np.cumsum(counts) - counts
        error = truth - f["score"]
        to_bag = np.repeat(error[:, None] * p["score"], counts, axis=0)
        to_weight = (to_bag * f["coded"]).sum(axis=1)
        to_weight = f["weight"] * (to_weight - np.repeat(np.add.reduceat(f["weight"] * to_weight, starts), counts))
        both = to_weight[:, None] * p["attend"]
        to_content = both * f["gate"] * (1 - f["content"] ** 2)
        to_gate = both * f["content"] * f["gate"] * (1 - f["gate"])
        to_coded = to_bag * f["weight"][:, None] + to_content @ p["content"].T + to_gate @ p["gate"].T
        to_coded *= 1 - f["coded"] ** 2
        return {
            "encode": f["x"].T @ to_coded, "encode_bias": to_coded.sum(axis=0), "content": f["coded"].T @ to_content,
            "gate": f["coded"].T @ to_gate, "attend": (f["content"] * f["gate"]).T @ to_weight,
            "score": f["bag"].T @ error, "score_bias": error.sum(keepdims=True),
        }


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    max_documents: int = 5000, max_chars: int = 50_000, rounds: int = 400,
) -> Scorer:
    """Learn a scorer from labelled documents: at most ``max_documents``, of at most ``max_chars`` characters.

    Without labels all scores are near one half.
    """
    sample = labelled_texts(docs, labels, label_col, max_documents, max_chars, id_col, text_col)
    random = np.random.default_rng(0)
    shapes = {
        "encode": (N_FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
        "attend": (ATTENTION,), "score": (HIDDEN,), "score_bias": (1,),
    }
    parts = {name: random.normal(0, 0.3, shape) * (not name.endswith("bias")) for name, shape in shapes.items()}
    if not sample:
        return Scorer(np.zeros(N_FEATURES), np.ones(N_FEATURES), parts)
    passages, counts = encode_passages([text for text, _ in sample])
    truth = np.array([label for _, label in sample], float)
    scorer = Scorer(passages.mean(axis=0), passages.std(axis=0) + 0.01, parts)
    mean = {name: np.zeros(shape) for name, shape in shapes.items()}
    square = {name: np.zeros(shape) for name, shape in shapes.items()}
    for turn in range(1, rounds + 1):
        for name, slope in scorer.slopes(passages, counts, truth).items():
            slope = slope / len(truth) - 1e-4 * parts[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            parts[name] += 0.02 * (mean[name] / (1 - 0.9**turn)) / (np.sqrt(square[name] / (1 - 0.99**turn)) + 1e-8)
    return scorer


def score(df: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: the id column, ``score`` (0 to 1) and ``attention``, the weight of each passage.

    Null and empty texts count as one empty passage.  Null ids stay null,
    repeated rows give repeated rows, an empty table gives no rows.  Other
    columns are not read.
    """
    scorer = df.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if batch.num_rows:
                passages, counts = encode_passages(batch.column("text").to_pylist())
                found = scorer.value.forward(passages, counts)
                weights = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), found["weight"])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found["score"]), weights], names=["id", "score", "attention"])

    schema = f"id {df.schema[id_col].dataType.simpleString()}, score double, attention array<double>"
    return id_and_bytes(df, id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from two thirds of the labels; the held-out third measures it."""
    docs = read_documents(spark, data_dir)
    held_out = fold("doc_id", 3) == 1
    scorer = train(docs, read_raw(spark, data_dir, "labels").where(~held_out))
    return score(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
