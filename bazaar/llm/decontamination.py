"""Finding benchmark items inside documents, also when some of their words were changed.

Texts are compared as word sequences. Windows as long as an item are taken wherever a short
word run of the item occurs; an item with at most a fifth of its words edited always keeps
such a run. A CGK random walk embeds windows and items so that a small edit distance becomes
a small Hamming distance: it copies the current word to the output and moves on or stays by a
random bit that depends on the step and the word. Sampling coordinates of several walks gives
the hash tables in which a window meets its item, and the exact edit distance decides.

Fewer samples agree the longer the sequences are. So long items are looked up by their pieces:
if at most a fifth of an item is edited, that also holds for one of its pieces at least.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table
from bazaar.llm.words import NOT_WORD, find_words, mix, sequence_hashes, text_slices, window_hashes

WALKS = 8
TABLES_PER_WALK = 5
COORDINATES = 3
EDITED_SHARE = 0.2
PIECE_WORDS = 32
"""Items of twice as many words or more are looked up by pieces of at least this many."""
BLOCK_ITEMS = 20_000
"""Items matched in one pass over the documents; more items take more passes."""


def embed(sequences: np.ndarray, lengths: np.ndarray, walk: int) -> np.ndarray:
    """CGK embedding of word sequences (one padded row each), three steps per word."""
    n, width = sequences.shape
    at, out = np.zeros(n, np.int64), np.zeros((n, 3 * width), np.uint64)
    rows = np.arange(n)
    for step in range(3 * width):
        inside = at < lengths
        word = np.where(inside, sequences[rows, np.minimum(at, width - 1)], np.uint64(0))
        out[:, step] = word
        at += inside & (mix(word ^ np.uint64(walk * 1_000_003 + step + 1)) >> np.uint64(63)).astype(bool)
    return out


def sampled_keys(sequences: np.ndarray, lengths: np.ndarray, shortest: int) -> np.ndarray:
    """One hash per table and sequence, from coordinates that even the shortest item fills."""
    keys = []
    for walk in range(WALKS):
        steps = embed(sequences[:, :shortest], np.minimum(lengths, shortest), walk)
        chosen = np.random.default_rng(walk).integers(0, max(1, min(2 * shortest, steps.shape[1])), (TABLES_PER_WALK, COORDINATES))
        for table, coordinates in enumerate(chosen):
            picked = steps[:, coordinates].ravel()
            starts = np.arange(len(sequences)) * COORDINATES
            keys.append(sequence_hashes(picked, starts, starts + COORDINATES) ^ mix(np.array([walk * 64 + table], np.uint64)))
    return np.stack(keys, axis=1)


def infix_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some part of ``text``, and where that part ends."""
    row, at = np.zeros(text.size + 1, np.int64), np.arange(text.size + 1)
    for i, word in enumerate(item.tolist(), 1):
        below = np.minimum(row[1:] + 1, row[:-1] + (text != np.uint64(word)))
        row = np.minimum.accumulate(np.concatenate([[i], below]) - at) + at
    end = int(row.argmin())
    return int(row[end]), end


@dataclass
class Items:
    """Benchmark items as word hashes, with seeds: (run hash, piece, place) sorted by hash.

    A short item is its only piece. The edits cut a piece into unedited runs; a seed is as long
    as the longest of them must be at least, up to four words.
    """

    ids: list
    words: list[np.ndarray]
    edited_share: float = EDITED_SHARE

    def __post_init__(self) -> None:
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.bands: dict[int, tuple[np.ndarray, dict[int, list[int]]]] = {}
        self.pieces: list[np.ndarray] = []
        self.places: list[tuple[int, int]] = []  # item of each piece, and where in it the piece begins
        for i, words in enumerate(self.words):
            cuts = np.linspace(0, words.size, max(1, words.size // PIECE_WORDS) + 1).astype(int).tolist()
            self.pieces += [words[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            self.places += [(i, a) for a in cuts[:-1]]
        by_size, by_band = defaultdict(list), defaultdict(list)
        for i, words in enumerate(self.pieces):
            edits = int(self.edited_share * words.size)
            size = min(4, -(-(words.size - edits) // (edits + 1)))
            by_size[size] += [(int(h), i, at) for at, h in enumerate(window_hashes(words, size))]
            by_band[self.band(words.size)].append(i)
        for size, seeds in by_size.items():
            hashes, item, at = zip(*sorted(seeds), strict=True)
            self.seeds[size] = np.array(hashes, np.uint64), np.array(item), np.array(at)
        for band, members in by_band.items():
            tables: dict[int, list[int]] = defaultdict(list)
            keys = sampled_keys(*padded([self.pieces[i] for i in members]), band)
            for i, row in zip(members, keys.tolist(), strict=True):
                for key in set(row):
                    tables[key].append(i)
            self.bands[band] = np.array(sorted(tables), np.uint64), tables

    @staticmethod
    def band(size: int) -> int:
        """The shortest piece length that shares hash tables with items of ``size`` words."""
        return 1 << (size.bit_length() - 1)


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as rows of one matrix, and their lengths."""
    lengths = np.array([s.size for s in sequences])
    rows = np.zeros((len(sequences), int(lengths.max())), np.uint64)
    for row, s in zip(rows, sequences, strict=True):
        row[: s.size] = s
    return rows, lengths


def candidate_windows(items: Items, words: np.ndarray, bounds: np.ndarray) -> dict[int, np.ndarray]:
    """Per band the first words of windows that may hold a piece of an item, each once."""
    found = defaultdict(list)
    for size, (hashes, piece, at) in items.seeds.items():
        runs = window_hashes(words, size)
        place = np.minimum(np.searchsorted(hashes, runs), hashes.size - 1)
        for p in np.flatnonzero(hashes[place] == runs).tolist():
            begin = bounds[np.searchsorted(bounds, p, "right") - 1]
            same = slice(place[p], np.searchsorted(hashes, runs[p], "right"))
            for i, q in zip(piece[same].tolist(), at[same].tolist(), strict=True):
                found[items.band(items.pieces[i].size)].append(max(begin, p - q))
    return {band: np.unique(starts) for band, starts in found.items()}


def find_items(items: Items, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
    """(text, item) to (edits, first word, word after the last) of the closest occurrence."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    tried: set[tuple[int, int]] = set()
    for band, starts in candidate_windows(items, words, bounds).items():
        texts = np.searchsorted(bounds, starts, "right") - 1
        ends = np.minimum(starts + band, bounds[texts + 1])
        known, tables = items.bands[band]
        for a in range(0, starts.size, 4096):
            windows = padded([words[s:e] for s, e in zip(starts[a : a + 4096], ends[a : a + 4096], strict=True)])
            if windows[0].shape[1] < band:
                windows = np.pad(windows[0], ((0, 0), (0, band - windows[0].shape[1]))), windows[1]
            keys = sampled_keys(*windows, band)
            hit = known[np.minimum(np.searchsorted(known, keys), known.size - 1)] == keys
            for w in np.flatnonzero(hit.any(axis=1)).tolist():
                place, text = int(starts[a + w]), int(texts[a + w])
                low, high = int(bounds[text]), int(bounds[text + 1])
                for piece in {i for key in keys[w][hit[w]].tolist() for i in tables[key]}:
                    i, before = items.places[piece]
                    item, start = items.words[i], max(low, place - before)
                    if (i, start) in tried:
                        continue
                    tried.add((i, start))
                    most = int(items.edited_share * item.size)
                    if best.get((text, i), (most + 1,))[0] == 0:
                        continue
                    if np.array_equal(words[start : min(high, start + item.size)], item):
                        best[text, i] = 0, start - low, start - low + item.size
                        continue
                    begin = max(low, start - most)
                    edits, end = infix_distance(item, words[begin : min(high, start + item.size + most)])
                    if edits < best.get((text, i), (most + 1,))[0]:
                        best[text, i] = edits, start - low, begin - low + end
    return best


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, end, data, offsets in text_slices(pc.utf8_lower(texts)):
        found = find_words(data, offsets, NOT_WORD)
        yield first, end, found.hashes, found.bounds


def _match_task(items: Items, item_type: pa.DataType) -> Callable:
    names = ["doc_id", "item_id", "edits", "item_words", "first_word", "end_word"]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, words, bounds in _word_hashes(batch.column(1)):
                found = find_items(items, words, bounds)
                if not found:
                    continue
                doc_ids = batch.column(0).take(pa.array([first + text for text, _ in found]))
                item_ids = pa.array([items.ids[i] for _, i in found], item_type)
                counts = [(edits, items.words[i].size, a, b) for (_, i), (edits, a, b) in found.items()]
                yield pa.RecordBatch.from_arrays([doc_ids, item_ids, *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True))], names)

    return match


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edited_share: float = EDITED_SHARE) -> DataFrame:
    """Occurrences of the items of ``benchmark`` (item_id, text) in the texts of ``docs``.

    Case and punctuation don't matter. An item occurs where at most ``edited_share`` of its
    words must be inserted, deleted or replaced. Returns per document and item its closest
    occurrence (the first found of equally close ones): ``doc_id``, ``item_id``, ``edits``,
    ``item_words``, ``first_word`` and ``end_word`` in the document. Texts of any length are searched
    whole, and repeated rows each. Null, empty and wordless items and texts match nothing. Items
    with the same text are all reported. Empty tables give an empty result.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {kind}, edits long, item_words long, first_word long, end_word long"
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        column = rows.column("text").combine_chunks()
        words = [w[a:b] for *_, w, bounds in _word_hashes(column) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        known = [(i, w) for i, w in zip(rows.column("item_id").to_pylist(), words, strict=True) if w.size]
        if not known:
            continue
        task = _match_task(Items([i for i, _ in known], [w for _, w in known], edited_share), rows.schema.field("item_id").type)
        found = docs.select("doc_id", "text").mapInArrow(task, schema)
        result = found if result is None else result.union(found)
    return docs.sparkSession.createDataFrame([], schema) if result is None else result


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """Drop every document that holds a benchmark item of at least ``least_words`` words.

    An item of one word, such as a bare answer, is found in every text with that word; raise
    ``least_words`` for a benchmark with such items. Documents are told apart by their text, so ids
    may be null or repeated, and repeated rows go or stay together. Documents with a null or empty
    text stay. All columns keep their names and values. Empty tables drop nothing.
    """
    text_hash = F.xxhash64("text")
    leaks = find_benchmark_items(docs.select(text_hash.alias("doc_id"), "text"), benchmark).where(F.col("item_words") >= least_words)
    leaks = leaks.select(F.col("doc_id").alias("__text_hash")).distinct()
    return docs.withColumn("__text_hash", text_hash).join(leaks, "__text_hash", "left_anti").drop("__text_hash")
