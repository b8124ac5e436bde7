"""Removing lines and passages that repeat across documents.

The unit is the line: its words are normalised and hashed, digests are grouped over all
documents, the document with the smallest id keeps its copy, and every later copy goes. Lines of
fewer than ``LINE_WORDS`` words stay, as answers, brackets or headings repeat without being copies.

Passages are also pasted across line breaks or inside longer lines, where whole lines don't match.
So every window of ``LEAST_WORDS`` words is looked up too. Most windows are unique, and only few
are compared over the corpus. The anchor of a window is the smallest hash of its runs of half as
many words. Equal windows have equal anchors, and neighbouring windows mostly share one. Anchors
are grouped first, and only windows whose anchor is found in several documents follow.

A digest keeps nothing but its smallest document id, so a line on every document is one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.tables import read_table, store
from bazaar.llm.words import LOWER, find_words, sequence_hashes, text_slices

LINE_WORDS = 3
"""Words that a repeated line has at least."""

LEAST_WORDS = 25
"""Words that a passage repeated inside lines or across them has at least."""

FILTER_BITS = 29
"""Largest size of the filter of repeated anchors, as a power of two. A full filter lets more
windows through to the comparison and never changes the result."""


@dataclass
class Windows:
    """Windows of a slice: first word, hash and anchor, and where each text's windows begin."""

    first: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # byte where each word of the slice begins
    word_bounds: np.ndarray  # text i has words word_bounds[i] to word_bounds[i + 1]


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def find_windows(data: np.ndarray, offsets: np.ndarray, size: int) -> Windows:
    """Every run of ``size`` words within a text, A-Z lower-cased."""
    words = find_words(LOWER[data], offsets)
    n = words.starts.size - size + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Windows(none, none.view(np.uint64), none.view(np.uint64), np.zeros(offsets.size, np.int64), words.starts, words.bounds)
    run = (size + 1) // 2
    at = np.arange(words.starts.size - run + 1)
    anchors = sliding_minimum(sequence_hashes(words.hashes, at, at + run), size - run + 1)
    text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    first = np.flatnonzero(at[:n] + size <= text_end[:n])
    return Windows(
        first, sequence_hashes(words.hashes, first, first + size), anchors[first], np.searchsorted(first, words.bounds), words.starts, words.bounds
    )


@dataclass
class Lines:
    """Lines with enough words of a slice: words from ``first`` to before ``end``, and their hashes."""

    first: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # text i has lines bounds[i] to bounds[i + 1]


def find_lines(data: np.ndarray, offsets: np.ndarray, least: int) -> Lines:
    """Every line of at least ``least`` words, A-Z lower-cased and without white space."""
    words = find_words(LOWER[data], offsets)
    line = np.searchsorted(np.flatnonzero(data == 10), words.starts)
    cut = np.ones(line.size + 1, bool)
    cut[1:-1] = line[1:] != line[:-1]
    cut[words.bounds] = True
    edges = np.flatnonzero(cut)
    long = np.diff(edges) >= least
    first, end = edges[:-1][long], edges[1:][long]
    return Lines(first, end, sequence_hashes(words.hashes, first, end), np.searchsorted(first, words.bounds))


def _distinct_rows(digests: np.ndarray, text: np.ndarray, doc_ids: pa.Array) -> pa.RecordBatch:
    """(digest, doc_id), each digest once per text."""
    order = np.lexsort((digests, text))
    text, digests = text[order], digests[order]
    new = np.ones(text.size, bool)
    new[1:] = (text[1:] != text[:-1]) | (digests[1:] != digests[:-1])
    return pa.RecordBatch.from_arrays([pa.array(digests[new].view(np.int64)), doc_ids.take(pa.array(text[new]))], ["digest", "doc_id"])


def _list_anchors(least_words: int) -> Callable:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                windows = find_windows(data, offsets, least_words)
                text = np.repeat(np.arange(end - first), np.diff(windows.bounds))
                new = np.ones(text.size, bool)
                new[1:] = (windows.anchors[1:] != windows.anchors[:-1]) | (text[1:] != text[:-1])
                yield _distinct_rows(windows.anchors[new], text[new], batch.column(0)[first:end])

    return anchors


def _list_units(line_words: int, least_words: int, repeated: np.ndarray) -> Callable:
    """Digests of all lines, and of the windows whose anchor is repeated."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                found, lines = find_windows(data, offsets, least_words), find_lines(data, offsets, line_words)
                bit = found.anchors & np.uint64(64 * repeated.size - 1)
                held = (repeated[(bit >> np.uint64(6)).view(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                owners = [np.repeat(np.arange(end - first), np.diff(side.bounds)) for side in (found, lines)]
                yield _distinct_rows(np.concatenate([found.hashes[held], lines.hashes]), np.concatenate([owners[0][held], owners[1]]), batch.column(0)[first:end])

    return units


def _anchor_filter(anchors: DataFrame) -> np.ndarray:
    """Bits that are set for every anchor found in several documents, by its lowest bits."""
    repeated = anchors.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeated = store(repeated.select("digest"), "repeated-anchors")
    size = min(FILTER_BITS, max(10, (8 * repeated.count()).bit_length()))
    bit = F.col("digest").bitwiseAND(F.lit((1 << size) - 1))
    placed = repeated.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(digest & 63 as int))").alias("bits"))
    table = placed.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(1 << (size - 6), np.uint64)
    filled[table.column("at").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return filled


def _stood_before(hashes: np.ndarray, size: int) -> np.ndarray:
    """Whether an equal unit begins at least ``size`` places earlier."""
    _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    return first[inverse] + size <= np.arange(hashes.size)


def _passages(windows: np.ndarray, size: int, lines: tuple[np.ndarray, np.ndarray, np.ndarray], known: np.ndarray) -> list[tuple[int, int]]:
    """Runs (first word, word after the last) of one text that are covered by repeated units.

    A unit is repeated if its hash is ``known`` from an earlier document or if an equal one ended
    before it in this text. ``windows`` has the hashes of all windows, ``lines`` the first words,
    ends and hashes of lines. Windows that touch join, and so do lines.
    """
    at = np.flatnonzero(_stood_before(windows, size) | np.isin(windows.view(np.int64), known))
    first, end, hashes = lines
    again = _stood_before(hashes, 1) | np.isin(hashes.view(np.int64), known)
    begins, ends = np.concatenate([at, first[again]]), np.concatenate([at + size, end[again]])
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    cuts = np.flatnonzero(begins[1:] > ends[:-1]) + 1
    return list(zip(begins[np.append(0, cuts)].tolist(), ends[np.append(cuts, begins.size) - 1].tolist(), strict=True)) if begins.size else []


def _remove_task(text_at: int, digests_at: int, line_words: int, least_words: int, schema: pa.Schema) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(text_at)):
                windows, lines, raw = find_windows(data, offsets, least_words), find_lines(data, offsets, line_words), data.tobytes()
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                texts, removed = [], []
                for i, known in enumerate(batch.column(digests_at)[first:end]):
                    begin, stop = int(offsets[i]), int(offsets[i + 1])
                    hashes = windows.hashes[windows.bounds[i] : windows.bounds[i + 1]]
                    digests = known.values.to_numpy(zero_copy_only=False) if known.is_valid else np.zeros(0, np.int64)
                    held, word = slice(lines.bounds[i], lines.bounds[i + 1]), windows.word_bounds[i]
                    own = lines.first[held] - word, lines.end[held] - word, lines.hashes[held]
                    starts = np.append(windows.starts[windows.word_bounds[i] : windows.word_bounds[i + 1]], stop)
                    kept, at, spans = [], begin, []
                    for u, v in _passages(hashes, least_words, own, digests):
                        kept.append(raw[at : starts[u]])
                        at = int(starts[v])
                        spans.append({"start": int(points[starts[u]] - points[begin]), "end": int(points[at] - points[begin])})
                    texts.append(b"".join([*kept, raw[at:stop]]).decode())
                    removed.append(spans)
                columns = [c[first:end] for i, c in enumerate(batch.columns) if i not in (text_at, digests_at)]
                whole = pa.array(texts, pa.string())
                whole = pc.if_else(batch.column(text_at)[first:end].is_valid(), whole, pa.scalar(None, pa.string()))
                columns += [whole, pa.array(removed, schema.field("removed").type)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return remove


def _known_units(texts: DataFrame, line_words: int, least_words: int) -> DataFrame:
    """(doc_id, digests): the units of each document that one with a smaller id has.

    A digest is reduced to its smallest id before that is joined back, so no row or task gathers
    the documents of a common line; Spark splits its rows in the join. Units are listed twice rather
    than stored, as they take almost as much space as the texts.
    """
    listed = "digest long, doc_id long"
    repeated = _anchor_filter(texts.mapInArrow(_list_anchors(least_words), listed))
    units = texts.mapInArrow(_list_units(line_words, least_words, repeated), listed)
    firsts = units.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    later = units.join(firsts, "digest").where("doc_id > first_id")
    return later.groupBy("doc_id").agg(F.collect_list("digest").alias("digests"))


def remove_repeated_passages(docs: DataFrame, line_words: int = LINE_WORDS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove lines and passages that an earlier document, or the same one before, has.

    Lines go from ``line_words`` words on, passages inside lines or across them from
    ``least_words`` words on. Documents rank by ``doc_id``. Returns all rows and columns of
    ``docs`` with ``text`` without the repeats, and ``removed``: their (start, end) in code points
    of the original text (a column of that name is replaced). Texts without repeats are unchanged.

    Null texts stay null and empty ones empty; rows with a null ``doc_id`` only lose what they
    repeat themselves; rows that share a ``doc_id`` don't count as copies of each other, so
    repeated rows stay alike. Texts of any length are searched whole. An empty table gives an
    empty result.
    """
    known = _known_units(docs.where("doc_id is not null").select("doc_id", "text"), line_words, least_words)
    known = known.select(F.col("doc_id").alias("__id"), F.col("digests").alias("__digests"))
    others = [f for f in docs.schema.fields if f.name not in ("text", "removed")]
    names = [f"_{i}" for i in range(len(others))]  # names may hold dots
    plain = docs.select(*(F.col(f"`{f.name}`").alias(name) for f, name in zip(others, names, strict=True)), "text", F.col("doc_id").alias("__doc_id"))
    joined = plain.join(known, F.col("__doc_id") == F.col("__id"), "left").drop("__doc_id", "__id")
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*(T.StructField(name, f.dataType) for f, name in zip(others, names, strict=True)), T.StructField("text", T.StringType()), T.StructField("removed", span)])
    arrow = pa.schema([*((name, pa.null()) for name in names), ("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    cleaned = joined.mapInArrow(_remove_task(len(others), len(others) + 1, line_words, least_words, arrow), schema)
    return cleaned.toDF(*(f.name for f in others), "text", "removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines and passages, and where they stood."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Clean the texts of ``docs``; a document with nothing left but removed passages goes.

    All columns keep their names and values, whatever they are called; only ``text`` and, if it
    is there, ``n_chars`` follow the removal. Odd rows are treated as in
    :func:`remove_repeated_passages`.
    """
    kept = F.struct("doc_id", *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(docs.columns) if c != "text"))
    cleaned = remove_repeated_passages(docs.select("doc_id", "text", kept.alias("row")))
    cleaned = cleaned.where(~(F.size("removed").cast("boolean") & F.col("text").rlike(r"^\s*$")))
    columns = {c: F.col(f"row._{i}") for i, c in enumerate(docs.columns)} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(value.alias(c) for c, value in columns.items()))
