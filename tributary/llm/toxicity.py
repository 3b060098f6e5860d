"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import (
    WORD_BYTES, fold, id_and_bytes, keep_texts, labelled_texts, read_documents, read_raw, small_batches, word_edges,
)

#: Words in one chain; a text is cut into chains of this length.
PASSAGE = 64
GRAM = 5
LEAST_SCORE, TOP_SCORE = -20.0, 20.0


def features(word: bytes) -> list[bytes]:
    """The word itself and its runs of five bytes, its edges marked."""
    marked = b"^" + word + b"$"
    return [word, *{marked[k : k + GRAM] for k in range(len(marked) - GRAM + 1)}]


@dataclass
class Tagger:
    """Tags every word clean or toxic; scores a text by what its tags add up to."""

    weights: dict[bytes, float] = field(default_factory=dict)
    bias: float = LEAST_SCORE
    #: Potentials of clean-clean, clean-toxic, toxic-clean and toxic-toxic neighbours.
    steps: tuple[float, float, float, float] = (1.0, 1.0, 1.0, 1.0)
    #: Intercept and weights of the document score.
    document: tuple[float, float, float] = (-LEAST_SCORE, 0.0, 0.0)
    most: int = 500_000
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        known, weights = self.known, self.weights
        if len(known) > self.most:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.bias + sum(weights.get(f, 0.0) for f in features(word))
        return np.fromiter(map(known.__getitem__, words), np.float64, len(words))

    def marginals(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """For every word of every text the probability that it is toxic."""
        passages = [words[k : k + PASSAGE] for words in texts for k in range(0, len(words), PASSAGE)]
        if not passages:
            return [np.zeros(0) for _ in texts]
        scores = np.full((len(passages), PASSAGE), LEAST_SCORE)
        sizes = np.array([len(p) for p in passages])
        real = np.arange(PASSAGE) < sizes[:, None]
        scores[real] = self.word_scores([word for p in passages for word in p])
        flat = chain(scores.T, self.steps)[2].T[real]
        return np.split(flat, np.cumsum([len(words) for words in texts])[:-1])

    def score(self, marginals: list[np.ndarray]) -> np.ndarray:
        return sigmoid(document_features(marginals) @ np.array(self.document))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chain(scores: np.ndarray, steps: tuple[float, float, float, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over chains of two tags, one chain a column.

    With two tags, forward and backward values are needed only as the ratio of
    toxic to clean.  Returns both ratios and the probabilities of toxic.
    """
    cc, ct, tc, tt = steps
    potentials = np.exp(np.clip(scores, LEAST_SCORE, TOP_SCORE))
    forward, backward = potentials.copy(), np.ones_like(potentials)
    for k in range(1, len(potentials)):
        forward[k] *= (ct + forward[k - 1] * tt) / (cc + forward[k - 1] * tc)
    for k in range(len(potentials) - 1, 0, -1):
        after = potentials[k] * backward[k]
        backward[k - 1] = (tc + after * tt) / (cc + after * ct)
    odds = forward * backward
    return forward, backward, odds / (1 + odds)


def document_features(marginals: list[np.ndarray]) -> np.ndarray:
    """One, the log of the expected number of toxic words, and the highest log odds of a word."""
    total = np.array([m.sum() for m in marginals])
    top = np.clip(np.array([m.max(initial=0.0) for m in marginals]), 1e-6, 1 - 1e-6)
    return np.stack([np.ones(len(total)), np.log(total + 1e-3), np.log(top / (1 - top))], axis=1)


def markers(texts: list[list[bytes]], labels: np.ndarray) -> set[bytes]:
    """Features far more frequent in toxic texts than chance allows for the number of features looked at."""
    toxic, clean = Counter(), Counter()
    cache: dict[bytes, list[bytes]] = {}
    for words, label in zip(texts, labels):
        found = set()
        for word in set(words):
            if word not in cache:
                cache[word] = features(word)
            found.update(cache[word])
        (toxic if label else clean).update(found)
    base = labels.mean()
    least = np.log(len(toxic) + len(clean) + 1) + 3
    chosen = set()
    for name, times in toxic.items():
        share = times / (times + clean[name])
        surprise = times * np.log(share / base) + (clean[name] * np.log((1 - share) / (1 - base)) if share < 1 else 0)
        if share > 0.8 and surprise > least:
            chosen.add(name)
    return chosen


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
    max_documents: int = 4000, max_chars: int = 50_000, rounds: int = 80,
) -> Tagger:
    """Learn a tagger from labelled documents.

    Words are labelled first: in toxic documents, a word is toxic if it carries a
    feature (the word or five bytes of it) that marks toxic documents.  The field
    learns from passages with such words and three times as many without.  The
    document score is then fitted to the document labels.

    At most ``max_documents`` labelled documents of at most ``max_chars``
    characters are used.  Without labels of both kinds, every text gets the same
    score: 1 if all labels are 1, else 0.
    """
    sample = labelled_texts(docs, labels, label_col, max_documents, max_chars, id_col, text_col)
    texts = [text.translate(WORD_BYTES).split() for text, _ in sample]
    truth = np.array([label for _, label in sample], bool)
    if not truth.any() or truth.all():
        return Tagger(document=(30.0 if len(truth) and truth.all() else -30.0, 0.0, 0.0))
    marks = markers(texts, truth)
    toxic_words = {w for words, t in zip(texts, truth) if t for w in set(words) if not marks.isdisjoint(features(w))}
    cut = [(words[k : k + PASSAGE], t) for words, t in zip(texts, truth) for k in range(0, len(words), PASSAGE)]
    tagged = [(p, [t and w in toxic_words for w in p]) for p, t in cut]
    with_toxic = [p for p in tagged if any(p[1])]
    without = [p for p in tagged if not any(p[1])]
    step = max(1, len(without) // (3 * len(with_toxic) + 100))
    tagger = fit([*with_toxic, *without[::step]], rounds)
    x = document_features(tagger.marginals(texts))
    tagger.document = tuple(logistic(x, truth))
    return tagger


def fit(passages: list[tuple[list[bytes], list[bool]]], rounds: int) -> Tagger:
    """Maximum likelihood with a small penalty on the weights, by Adam on all passages at once."""
    vocabulary: dict[bytes, int] = {}
    names: dict[bytes, int] = {}
    words = np.full((PASSAGE, len(passages)), -1)
    tags = np.zeros((PASSAGE, len(passages)))
    for column, (passage, truth) in enumerate(passages):
        words[: len(passage), column] = [vocabulary.setdefault(w, len(vocabulary)) for w in passage]
        tags[: len(passage), column] = truth
    lists = [[names.setdefault(f, len(names)) for f in features(w)] for w in vocabulary]
    used, owner = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(f) for f in lists])
    real = words >= 0
    both = real[1:] & real[:-1]
    before, after = tags[:-1][both], tags[1:][both]
    seen = np.array([((1 - before) * after).sum(), (before * (1 - after)).sum(), (before * after).sum()])
    values = np.zeros(len(names) + 4)  # features, bias, three steps
    values[-4] = -4.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        steps = (1.0, *np.exp(values[-3:]))
        by_word = values[-4] + np.bincount(owner, values[used], len(lists))
        scores = np.where(real, by_word[words], LEAST_SCORE)
        forward, backward, toxic = chain(scores, steps)
        error = np.where(real, tags - toxic, 0.0)
        next_toxic = np.exp(np.clip(scores[1:], LEAST_SCORE, TOP_SCORE)) * backward[1:]
        pairs = np.stack([steps[1] * next_toxic, steps[2] * forward[:-1], steps[3] * forward[:-1] * next_toxic])
        expected = (pairs / (1 + pairs.sum(axis=0)))[:, both].sum(axis=1)
        word_error = np.bincount(words[real], error[real], len(lists))
        slope = np.concatenate([np.bincount(used, word_error[owner], len(names)), [error.sum()], seen - expected])
        slope[:-4] -= 0.05 * values[:-4]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values += 0.15 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
    weights = {name: float(values[k]) for name, k in names.items() if abs(values[k]) > 1e-3}
    return Tagger(weights, float(values[-4]), (1.0, *map(float, np.exp(values[-3:]))))


def logistic(x: np.ndarray, truth: np.ndarray, turns: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        p = sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (truth - p) - 0.1 * weights)
    return weights


def score(df: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: the id column, ``score`` (0 to 1) and ``spans``, the byte offsets of toxic words.

    Null and empty texts have no toxic word and get the score of such a text.
    Null ids stay null, repeated rows give repeated rows, an empty table gives
    no rows.  Other columns are not read.
    """
    tagger = df.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            plain = [text.translate(WORD_BYTES) for text in batch.column("text").to_pylist()]
            marginals = tagger.value.marginals([text.split() for text in plain])
            spans = [
                word_edges(text).reshape(-1, 2)[m >= 0.5].tolist() if m.max(initial=0) >= 0.5 else []
                for text, m in zip(plain, marginals)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(tagger.value.score(marginals)), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                names=["id", "score", "spans"],
            )

    schema = f"id {df.schema[id_col].dataType.simpleString()}, score double, spans array<array<long>>"
    return id_and_bytes(df, id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def keep_clean(df: DataFrame, tagger: Tagger, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``df``, with all their columns, whose text scores below ``limit``."""
    tagger = df.sparkSession.sparkContext.broadcast(tagger)

    def clean(texts: list[bytes]) -> list[bool]:
        marginals = tagger.value.marginals([text.translate(WORD_BYTES).split() for text in texts])
        return (tagger.value.score(marginals) < limit).tolist()

    return keep_texts(df, text_col, clean)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labels; the held-out fifth measures it."""
    docs = read_documents(spark, data_dir)
    held_out = fold("doc_id", 5) == 0
    tagger = train(docs, read_raw(spark, data_dir, "labels").where(~held_out))
    return score(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
