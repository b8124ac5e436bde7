"""Token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece inside a word in one pass. Dynamic
programming over end positions keeps only the best score and the number of pieces that gives
it. Ties keep the piece that starts first, a character that no piece covers scores ten below
the worst piece, and neighbouring unknown characters count as one piece, as unigram
tokenizers do. Words are counted once per task and then looked up.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.tables import read_table
from bazaar.llm.words import SlotIndex, find_words, text_slices

PIECES_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1 << 21


def read_pieces(folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces and log-probabilities from the vocabulary file in ``folder`` (TOKENIZER_DIR).

    The file ranks its pieces by merge order, most useful first, and has no probabilities; a
    piece of rank r gets those of Zipf's law, proportional to 1 / (r + 1).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE))
    usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(usable))))
    return [(model.id_to_piece(i), -math.log(r + 1) - total) for r, i in enumerate(usable)]


class PieceCounter:
    """Best score and piece count of words under a unigram vocabulary."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(self, word: str) -> tuple[int, float]:
        """(pieces, score) of the best segmentation of ``word``."""
        size, at, unknown = len(word), 0, self.unknown
        best, pieces, in_unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for last, (length, score) in chain(self.automaton.iter(word), [(size - 1, (0, -math.inf))]):
            end = last + 1
            while at < end:  # a new position begins as an unknown character
                best[at + 1], pieces[at + 1], in_unknown[at + 1] = best[at] + unknown, pieces[at] + (not in_unknown[at]), True
                at += 1
            score += best[end - length]
            if score > best[end] or (score == best[end] and in_unknown[end]):
                best[end], pieces[end], in_unknown[end] = score, pieces[end - length] + 1, False
        return pieces[size], best[size]


def _count_task(pieces: list[tuple[str, float]]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, index, values = PieceCounter(pieces), SlotIndex(), np.zeros((0, 2))
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                if len(index) > CACHED_WORDS:
                    index, values = SlotIndex(), np.zeros((0, 2))
                words, raw = find_words(data, offsets), data.tobytes()
                slots, new = index.place(words.hashes)
                spans = zip(words.starts[new].tolist(), words.ends[new].tolist(), strict=True)
                found = [counter.count(WORD_START + raw[a:b].decode()) for a, b in spans]
                values = np.concatenate([values, np.array(found, float).reshape(-1, 2)])
                totals = np.concatenate([np.zeros((1, 2)), np.cumsum(values[slots], axis=0)])[words.bounds]
                n_tokens, score = np.diff(totals, axis=0).T
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first:end],
                        pa.array(np.diff(words.bounds)),
                        pa.array(np.rint(n_tokens).astype(np.int64)),
                        pa.array(score),
                    ],
                    ["doc_id", "n_words", "n_tokens", "log_probability"],
                )

    return count


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """Count the unigram tokens of every text.

    Words are runs of characters other than ASCII white space; each is tokenised with a word
    start mark in front. Returns ``doc_id``, ``n_words``, ``n_tokens`` and
    ``log_probability`` of the best segmentation. Null, empty and wordless texts have no
    tokens; repeated rows are counted each; an empty table gives no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _count_task(pieces), "doc_id long, n_words long, n_tokens long, log_probability double"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token counts of all documents."""
    return count_tokens(read_table(spark, folder, "documents"), read_pieces())
