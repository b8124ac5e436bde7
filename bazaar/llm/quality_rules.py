"""Rule-based quality filtering as a short-circuit cascade.

A rule rejects a text by one measure. Rules differ in cost and in how much they reject, so
the cascade first times every rule and counts its rejections on a sample, then runs the rules
by rejections per second. A text that one rule rejected is not measured for later rules. The
order changes the cost only: a text is kept exactly if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table
from bazaar.llm.words import SPACES, find_words, text_slices, window_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NOT_NEWLINE = np.zeros(256, bool)
NOT_NEWLINE[10] = True
WINDOW = 8
SAMPLE_ROWS = 100
"""Texts of each partition that the rules are timed on."""


class TextBatch:
    """Texts of one slice, with what several measures share."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return self.offsets.size - 1

    @cached_property
    def words(self):
        return find_words(self.data, self.offsets)

    @cached_property
    def lines(self):
        return find_words(self.data, self.offsets, NOT_NEWLINE)

    @cached_property
    def windows(self) -> np.ndarray:
        return window_hashes(self.words.hashes, WINDOW)

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in ``chosen``."""
        return np.diff(np.concatenate([[0], np.cumsum(chosen)])[self.offsets])


def n_words(batch: TextBatch, rows: np.ndarray) -> np.ndarray:
    """Words of a text."""
    return np.diff(batch.words.bounds)[rows]


def word_chars(batch: TextBatch, rows: np.ndarray) -> np.ndarray:
    """Code points inside words."""
    return batch.count_bytes(~SPACES[batch.data] & ((batch.data & 0xC0) != 0x80))[rows]


def n_symbols(batch: TextBatch, rows: np.ndarray) -> np.ndarray:
    """Characters that mark up text rather than spell it."""
    return batch.count_bytes(SYMBOLS[batch.data])[rows]


def n_dup_lines(batch: TextBatch, rows: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    lines, starts = batch.lines, batch.words.starts
    spoken = np.searchsorted(starts, lines.ends) > np.searchsorted(starts, lines.starts)
    out = np.zeros(rows.size, np.int64)
    for i, (a, b) in enumerate(zip(lines.bounds[rows].tolist(), lines.bounds[rows + 1].tolist(), strict=True)):
        if b - a > 1:
            held = lines.hashes[a:b][spoken[a:b]]
            out[i] = held.size - len(set(held.tolist()))
    return out


def n_repeat_words(batch: TextBatch, rows: np.ndarray) -> np.ndarray:
    """Words inside 8-word windows that the text holds at least twice, the first included."""
    bounds, out = batch.words.bounds, np.zeros(rows.size, np.int64)
    for i, (a, b) in enumerate(zip(bounds[rows].tolist(), bounds[rows + 1].tolist(), strict=True)):
        runs = batch.windows[a : b - WINDOW + 1] if b - a > WINDOW else batch.windows[:0]
        order = np.argsort(runs)
        same = np.flatnonzero(runs[order[1:]] == runs[order[:-1]])
        if same.size:
            begins = np.zeros(b - a + 1, np.int64)
            begins[np.union1d(order[same], order[same + 1])] = 1
            covered = np.cumsum(begins)
            covered[WINDOW:] -= covered[:-WINDOW].copy()
            out[i] = np.count_nonzero(covered[: b - a])
    return out


def n_stutters(batch: TextBatch, rows: np.ndarray) -> np.ndarray:
    """Words equal to the word just before them."""
    hashes, bounds = batch.words.hashes, batch.words.bounds
    same = np.zeros(hashes.size + 1, np.int64)
    np.cumsum(hashes[1:] == hashes[:-1], out=same[2:] if hashes.size else same[:0])
    first = np.minimum(bounds[:-1] + 1, bounds[1:])
    return (same[bounds[1:]] - same[first])[rows]


@dataclass(frozen=True)
class Rule:
    """Reject a text if ``rejects(values, words)`` holds for its measured value."""

    name: str
    measure: Callable[[TextBatch, np.ndarray], np.ndarray]
    rejects: Callable[[np.ndarray, np.ndarray], np.ndarray]


BASE_RULES = (
    Rule("too_short", n_words, lambda n, words: n < 20),
    Rule("repeats_itself", n_repeat_words, lambda n, words: 100 * n > 30 * words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", n_symbols, lambda n, words: 100 * n > 10 * words),
    Rule("stutters", n_stutters, lambda n, words: 100 * n > 30 * words),
    Rule("long_words", word_chars, lambda n, words: n > 40 * words),
)
MEASURES = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)


def cascade(batch: TextBatch, rules: Sequence[Rule], known: dict[Callable, np.ndarray] | None = None) -> np.ndarray:
    """Which texts pass all rules; each rule sees only what earlier ones let through.

    ``known`` has measures of the whole batch that need not be taken again.
    """
    known, alive = known or {}, np.arange(len(batch))
    words = known[n_words] if n_words in known else n_words(batch, alive)
    for rule in rules:
        values = known[rule.measure][alive] if rule.measure in known else rule.measure(batch, alive)
        alive = alive[~rule.rejects(values, words[alive])]
        if not alive.size:
            break
    kept = np.zeros(len(batch), bool)
    kept[alive] = True
    return kept


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second on a sample, best first; ties keep the given order.

    The sample is the first ``sample_rows`` texts of every partition. Tasks measure them and
    return only sums.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, spent, rejected = sample_rows, [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for *_, data, offsets in text_slices(batch.column(0)[:left]):
                texts = TextBatch(data, offsets)
                rows = np.arange(len(texts))
                words = n_words(texts, rows)
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[i] += int(rule.rejects(rule.measure(texts, rows), words).sum())
                    spent[i] += time.perf_counter() - began
            left -= min(left, batch.num_rows)
            if not left:
                break
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(rejected, pa.int64()), pa.array(spent)], ["rule", "rejected", "spent"])

    trial = docs.select("text").mapInArrow(measure, "rule int, rejected long, spent double")
    rates = {r.rule: r.rejected / (r.spent + 1e-6) for r in trial.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("spent").alias("spent")).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -rates.get(i, 0))]


def filter_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes every rule, with all their columns.

    Null, empty and wordless texts have no words and are rejected by ``too_short``. Repeated
    rows are judged alike; an empty table stays empty.
    """
    ordered = order_rules(docs, rules)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(place)):
                yield batch.slice(first, end - first).filter(pa.array(cascade(TextBatch(data, offsets), ordered)))

    plain = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))  # names may hold dots
    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)


def measure_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document with its measures and the verdict of the rules.

    Returns ``doc_id``, the measures ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (rejected by a base rule: fewer
    than 20 words, or over 30 % repeated words) and ``kept`` (no rule rejects it). Null and empty
    texts and texts without words have zero measures and fail. Texts of any length are measured
    whole, repeated rows each alike, and an empty table gives no rows. The verdict doesn't depend on
    the order of the rules.
    """
    ordered = order_rules(docs, rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                texts = TextBatch(data, offsets)
                rows = np.arange(len(texts))
                values = {m: m(texts, rows) for m in MEASURES}
                words, failed = values[n_words], np.zeros(len(texts), bool)
                for rule in BASE_RULES:
                    failed |= rule.rejects(values[rule.measure], words)
                kept = np.zeros(len(texts), bool)
                kept[~failed] = cascade(texts, ordered, values)[~failed]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], *map(pa.array, values.values()), pa.array(failed), pa.array(kept)],
                    ["doc_id", *(m.__name__ for m in MEASURES), "base_failed", "kept"],
                )

    schema = "doc_id long, " + ", ".join(f"{m.__name__} long" for m in MEASURES)
    return docs.select("doc_id", "text").mapInArrow(measure, schema + ", base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return measure_documents(read_table(spark, folder, "documents"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Drop documents that any quality rule rejects; see :func:`filter_documents` for odd rows."""
    return filter_documents(docs)
