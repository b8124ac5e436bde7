"""Packed token-id matrices for training, by best-fit-decreasing.

Documents longer than a row are split without loss. Each task sorts a block of pieces by
length, longest first, and puts each into the open row that leaves least room. A segment tree
over free capacity finds that row in as many steps as the row length has bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table
from bazaar.llm.token_ids import TextEncoder, read_ranks
from bazaar.llm.words import text_slices

ROW_TOKENS = 2048
BLOCK_TOKENS = 1 << 22
"""Tokens packed at a time in a task; bounds its memory."""

ROWS = "row_id long, n_tokens int, doc_ids array<long>, starts array<long>, cumulative_lengths array<int>, input_ids binary, positions binary"


class CapacityTree:
    """Open rows by free capacity; finds the smallest capacity of at least a given size."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, row: int, capacity: int) -> None:
        """Register ``row`` with ``capacity`` tokens free."""
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, capacity) of the tightest row that fits ``size``."""
        node = self.leaves + size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Rows of item numbers whose lengths sum to at most ``size`` each."""
    tree, rows = CapacityTree(size), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, capacity = tree.take(lengths[item]) or (len(rows), size)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.add(row, capacity - lengths[item])
    return rows


def _matrix_task(ranks: bytes, size: int) -> Callable:
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    names = [c.split()[0] for c in ROWS.split(", ")]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_row = TextEncoder(ranks), TaskContext.get().partitionId() << 33
        end_id = encoder.encoding.max_token_value
        pieces: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_row, held
            rows = []
            for row in best_fit_decreasing([p[1].size for p in pieces], size):
                ids, positions = np.full(size, end_id, "<u2"), np.zeros(size, "<u2")
                ends = np.cumsum([0, *(pieces[i][1].size for i in row)])
                for i, a, b in zip(row, ends[:-1], ends[1:], strict=True):
                    ids[a:b], positions[a:b] = pieces[i][1], np.arange(b - a)
                rows.append(
                    (next_row, int(ends[-1]), [pieces[i][0] for i in row], [pieces[i][2] for i in row], ends, ids.tobytes(), positions.tobytes())
                )
                next_row += 1
            pieces.clear()
            held = 0
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                for doc_id, ids in zip(batch.column(0)[first:end].to_pylist(), encoder.encode(data, offsets), strict=True):
                    ids = np.append(ids, end_id).astype("<u2")
                    pieces += [(doc_id, ids[a : a + size], a) for a in range(0, ids.size, size)]
                    held += ids.size
                if held >= BLOCK_TOKENS:
                    yield flush()
        if pieces:
            yield flush()

    return make


def token_matrices(docs: DataFrame, row_tokens: int = ROW_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """Rows of packed token ids with segment bounds and position resets.

    Every document is tokenised and ended with the end-of-text id. Returns per row: ``row_id``,
    ``n_tokens`` without padding, the ``doc_ids`` of its segments in order, their ``starts``
    (tokens of the document before the segment),
    ``cumulative_lengths`` (segment i is tokens c[i] to c[i + 1]), ``input_ids`` and
    ``positions`` (``row_tokens`` little-endian unsigned 16-bit numbers each; positions start
    again at 0 in every segment). Padding is the end-of-text id at position 0. Null and empty
    texts give one end-of-text id; repeated rows are packed each; an empty table gives no rows.
    """
    if not 0 < row_tokens < 1 << 16:
        raise ValueError("row_tokens must be from 1 to 65535")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _matrix_task(read_ranks(tokenizer_dir), row_tokens), ROWS
    )


def document_token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return token_matrices(read_table(spark, folder, "documents"))
