"""Packing documents into fixed training windows by minimum bin slack.

Each task packs its own documents, so nothing is shuffled. Whole windows are cut from long
documents; what remains of each document is shorter than a window. For every window a bitset
subset-sum over the multiset of remaining lengths finds the sum closest to the capacity, and
backtracking gives how many pieces of each length to take. Only the last pieces of a task are
cut once more to fill windows, so a task pads one window at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table
from bazaar.llm.token_ids import TextEncoder, read_ranks
from bazaar.llm.words import text_slices

WINDOW = 1024
SEPARATOR = 0
STOCK = 1000
"""Pieces kept back while more documents come, so that windows have lengths to choose from."""

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``capacity`` without exceeding it.

    ``counts`` has the pieces at hand by length. Bit s of ``reached`` says that some choice
    sums to s; longer pieces are offered first and the search ends at an exact fit.
    """
    reached, steps, full = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length], capacity // length)
        if not left:
            continue
        steps.append((length, left, reached))
        times = 1
        while left:
            times = min(times, left)
            reached |= (reached << (times * length)) & full
            left -= times
            times *= 2
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, most, before in reversed(steps):
        used = next(k for k in range(most + 1) if total >= k * length and before >> (total - k * length) & 1)
        if used:
            chosen[length] = used
            total -= used * length
    return chosen


class Packer:
    """Pieces waiting for a window, by length, and the windows made of them."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.size = 0

    def add(self, piece: tuple) -> None:
        """Let a piece (doc_id, start, ids, doc_tokens) wait for a window."""
        self.waiting[len(piece[2])].append(piece)
        self.size += 1

    def _take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.size -= 1
        return piece

    def windows(self, keep: int) -> Iterator[tuple]:
        """Rows of finished windows until ``keep`` pieces or fewer wait."""
        while self.size > keep:
            chosen = fill_window({length: len(held) for length, held in self.waiting.items()}, self.window)
            pieces = [self._take(length) for length, n in chosen.items() for _ in range(n)]
            room = self.window - sum(len(p[2]) for p in pieces)
            if room and self.size:
                doc_id, start, ids, tokens = self._take(max(self.waiting))
                pieces.append((doc_id, start, ids[:room], tokens))
                self.add((doc_id, start + room, ids[room:], tokens))
            offset = 0
            for doc_id, start, ids, tokens in pieces:
                yield doc_id, start, len(ids), ids.tobytes(), tokens, self.sequence, offset
                offset += len(ids)
            self.sequence += 1


def _pack_task(ranks: bytes, window: int) -> Callable:
    names = [c.split()[0] for c in PIECES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(ranks), Packer(window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                for doc_id, ids in zip(batch.column(0)[first:end].to_pylist(), encoder.encode(data, offsets), strict=True):
                    ids = np.append(ids, np.uint32(SEPARATOR)).astype("<u4")
                    for start in range(0, ids.size, window):
                        packer.add((doc_id, start, ids[start : start + window], ids.size))
                if rows := list(packer.windows(STOCK)):
                    yield batch_of(rows)
        if rows := list(packer.windows(0)):
            yield batch_of(rows)

    return pack


def pack_documents(docs: DataFrame, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise every document, end it with token 0 and pack the ids into windows.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of the document
    with the closing 0), ``sequence_id`` and ``offset`` (its place in the window, without
    gaps). Each id is in exactly one piece. Null and empty texts give the closing 0 alone;
    repeated rows are packed each; a null ``doc_id`` stays null; an empty table gives no rows. Texts
    of any length are cut into windows. Among choices that fill a window equally, one with longer
    pieces wins.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _pack_task(read_ranks(tokenizer_dir), window), PIECES
    )


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed windows, with a checksum of its ids."""
    return pack_stage(read_table(spark, folder, "documents"))


def pack_stage(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and describe each piece by the checksum of its ids.

    Odd rows are treated as in :func:`pack_documents`; only ``doc_id`` and ``text`` are read.
    """
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
