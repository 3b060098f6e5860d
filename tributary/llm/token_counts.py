"""Numbers of unigram-tokenizer pieces, counted without building the pieces."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tributary.llm.common import id_and_bytes, read_documents, rows_of, tokenizer_file

SPACE = "▁"
#: What an unknown character costs below the worst piece.
UNKNOWN_PENALTY = 10.0

Vocabulary = list[tuple[str, float]]


class PieceCounter:
    """Counts the pieces of the best segmentation of a word.

    An Aho-Corasick automaton lists the vocabulary pieces that end at each
    character; the best score of every prefix comes with its number of pieces.
    Equal scores go to the longest last piece.  A character that is no piece
    itself is unknown, and neighbouring unknown characters are one piece.
    """

    def __init__(self, vocabulary: Vocabulary, most: int = 1_000_000) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, int]] = {}
        self.most = most

    def best(self, word: str) -> tuple[int, int]:
        """Pieces and unknown pieces of one word."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ending[end].append(match)
        scores, counts = [0.0], [(0, 0)]
        after_unknown = [False]
        for end, matches in enumerate(ending, 1):
            top, start = None, 0
            for size, score in sorted(matches, reverse=True):
                if top is None or scores[end - size] + score > top:
                    top, start = scores[end - size] + score, end - size
            is_unknown = not any(size == 1 for size, _ in matches) and (top is None or scores[end - 1] + self.unknown > top)
            if is_unknown:
                top, start = scores[end - 1] + self.unknown, end - 1
            pieces, unknown = counts[start]
            new = not (is_unknown and after_unknown[start])
            scores.append(top)
            counts.append((pieces + new, unknown + (is_unknown and new)))
            after_unknown.append(is_unknown)
        return counts[-1]

    def count(self, text: str) -> tuple[int, int]:
        """Pieces and unknown pieces of a text, cut before every space."""
        if not text:
            return 0, 0
        marked = text.replace(" ", SPACE)
        words = Counter(marked.removeprefix(SPACE).split(SPACE))
        if len(self.known) + len(words) > self.most:
            self.known.clear()
        pieces = unknown = 0
        for word, times in words.items():
            if (found := self.known.get(word)) is None:
                found = self.known[word] = self.best(SPACE + word)
            pieces += times * found[0]
            unknown += times * found[1]
        return pieces, unknown


_counters: dict[int, PieceCounter] = {}


def piece_counter(vocabulary: Vocabulary) -> PieceCounter:
    """The counter of this Python process; tasks of one worker share it."""
    key = hash(tuple(vocabulary))
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(vocabulary)
    return _counters[key]


def count_tokens(df: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every whole text: the id column, ``n_tokens``, ``n_unknown``.

    ``vocabulary`` lists the pieces of a unigram tokenizer with their log
    probabilities; a word starts with the mark U+2581.  The counts are those of
    the tokenizer's own segmentation, ties included.

    Null and empty texts have no tokens.  Null ids stay null, repeated rows give
    repeated rows, an empty table gives no rows.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            counts = [counter.count(text.decode()) for _, text in rows_of([batch])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([c[0] for c in counts], pa.int64()), pa.array([c[1] for c in counts], pa.int64())],
                names=["id", "n_tokens", "n_unknown"],
            )

    schema = f"id {df.schema[id_col].dataType.simpleString()}, n_tokens long, n_unknown long"
    return id_and_bytes(df, id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def ranked_vocabulary(path: str) -> Vocabulary:
    """Unigram pieces from a SentencePiece file that ranks its pieces.

    Such a file has no probabilities, so a piece gets the log probability that
    Zipf's law gives its rank.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return [(piece, -log(rank * total)) for rank, piece in enumerate(pieces, 1)]


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token counts of all documents."""
    return count_tokens(read_documents(spark, data_dir), ranked_vocabulary(tokenizer_file("piece_bpe_32k.model")))
