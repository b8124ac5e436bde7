"""Aligning the tokens of two tokenizers over the same texts.

A byte-level BPE vocabulary (A) and a sentence-piece BPE vocabulary with byte fallback (B) both
split a space and the text after it into tokens that cover the same bytes. Where tokens of both
end together, a group closes: the smallest runs of A and B tokens with equal bytes.

Neither tokenizer joins what stands before a space with what follows, unless more white space
stands there. Texts are cut at such spaces, and every distinct stretch is aligned once per task.

Long texts are read in byte ranges by many tasks. A range gives a fragment: an open prefix up to
its first cut, closed groups, and an open suffix from its last cut on. Two neighbouring fragments
compose by aligning the suffix and the prefix between them, or, without a cut, by joining open
bytes. This is associative, so a tree of compositions in any shape gives the whole text's groups.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table, store
from bazaar.llm.token_ids import TextEncoder, read_ranks
from bazaar.llm.words import SPACES, SlotIndex, hash_ranges, text_slices

PIECE_FILE = "piece_bpe_32k.model"

RANGE_BYTES = 1 << 16
"""Longer texts are read in ranges of this many bytes."""

FAN_IN = 16
"""Neighbouring fragments that one step of the tree composes."""

JOINED_STRETCHES = 200
"""New stretches that one call of each tokenizer encodes."""

CACHED_STRETCHES = 1 << 18
FREQUENT_PAIRS = 1 << 17
"""Most frequent id pairs whose counts every task holds; the others are joined."""

PARTS = {"a_ids": "<u2", "b_ids": "<u2", "a_ends": "?", "b_ends": "?"}
"""What describes an aligned text, each as one binary value: ids, and one bit for every token that
says whether it ends a group."""

TOKENS = ", ".join(f"{c} binary" for c in PARTS)


def pack(values: np.ndarray) -> bytes:
    """One of :data:`PARTS` as it is stored."""
    return (np.packbits(values) if values.dtype == bool else values).tobytes()


def space_cuts(data: np.ndarray) -> np.ndarray:
    """Where a space follows a character other than white space, from the fourth byte on.

    White space beyond ASCII has two or three bytes in UTF-8.
    """
    if data.size < 4:
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data[3:] == 32) & ~SPACES[data[2:-1]]) + 3
    last, middle, first = (data[at - i].astype(np.int64) for i in (1, 2, 3))
    wide = (middle == 0xC2) & ((last == 0x85) | (last == 0xA0))
    wide |= (first == 0xE2) & (middle == 0x80) & ((last <= 0x8A) | np.isin(last, (0xA8, 0xA9, 0xAF)))
    wide |= np.isin(first << 16 | middle << 8 | last, (0xE19A80, 0xE2819F, 0xE38080))
    return at[~wide]


class Pool:
    """Runs of values by slot, gathered for many slots at once."""

    def __init__(self, kind: str) -> None:
        self.values, self.starts, self.lengths = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Append one run for each of the next slots."""
        self.starts = np.concatenate([self.starts, self.values.size + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])

    def gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of ``slots`` one after another, and where each begins."""
        sizes = self.lengths[slots]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        return self.values[np.repeat(self.starts[slots] - begin[:-1], sizes) + np.arange(begin[-1])], begin


@lru_cache(maxsize=2)
def _tokenizers(ranks: bytes, piece_file: bytes):
    """Both tokenizers, each with the bytes and the number of bytes of every token."""
    from sentencepiece import SentencePieceProcessor

    a, b = TextEncoder(ranks).encoding, SentencePieceProcessor(model_proto=piece_file)
    a_bytes = [a.decode_single_token_bytes(i) for i in range(a.max_token_value)]
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    if max(len(a_bytes), len(b_bytes)) > 1 << 16:
        raise ValueError("token ids do not fit in 16 bits")
    return a, b, *((t, np.fromiter(map(len, t), np.int64, len(t))) for t in (a_bytes, b_bytes))


class PairAligner:
    """Aligns stretches of text that begin with a space, remembering those it has seen."""

    def __init__(self, ranks: bytes, piece_file: bytes):
        self.a, self.b, *self.tokens = _tokenizers(ranks, piece_file)
        self._forget()

    def _forget(self) -> None:
        self.index, self.pools, self.equal = SlotIndex(), [Pool(kind) for kind in PARTS.values()], np.zeros(0, bool)

    def _encode(self, stretches: list[bytes]) -> tuple[list[int], list[int]] | None:
        """Ids of stretches that may stand one after another; None if the tokens' bytes differ."""
        joined = b"".join(stretches)
        text = joined.decode()
        a = self.a.encode_ordinary(text)
        b = self.b.encode(text[1:]) if len(text) > 1 else [self.b.piece_to_id("▁")]  # it puts a space in front itself
        same = all(b"".join(map(known.__getitem__, ids)) == joined for ids, (known, _) in zip((a, b), self.tokens, strict=True))
        return (a, b) if same else None

    def _learn(self, stretches: list[bytes]) -> None:
        """Align new stretches. Those that end in white space are encoded alone."""
        runs: list[list[int]] = [[]]
        for i, stretch in enumerate(stretches):
            if stretch[-1] < 33 or stretch[-1] > 127 and stretch.decode()[-1].isspace():
                runs += [[i], []]
            elif len(runs[-1]) == JOINED_STRETCHES:
                runs.append([i])
            else:
                runs[-1].append(i)
        equal, order, ids = np.ones(len(stretches), bool), [], ([], [])
        while runs:
            run = runs.pop()
            found = self._encode([stretches[i] for i in run]) if run else ([], [])
            if found:
                order += run
                ids[0].extend(found[0])
                ids[1].extend(found[1])
            elif len(run) > 1:
                runs += [run[: len(run) // 2], run[len(run) // 2 :]]
            else:
                equal[run] = False
        ends = np.cumsum([len(stretches[i]) for i in order], dtype=np.int64)
        sides = [np.array(side, np.int64) for side in ids]
        closes = [np.cumsum(sizes[side]) for side, (_, sizes) in zip(sides, self.tokens, strict=True)]
        marks = [np.isin(x, y, assume_unique=True) for x, y in (closes, closes[::-1])]
        place = np.argsort(np.array(order, np.int64))
        for i, (pool, values) in enumerate(zip(self.pools, [*sides, *marks], strict=True)):
            cut = np.searchsorted(closes[i % 2], ends, "right")
            lengths = np.zeros(len(stretches), np.int64)
            lengths[order] = np.diff(cut, prepend=0)
            learned = Pool(pool.values.dtype)
            learned.add(values, np.diff(cut, prepend=0))
            pool.add(learned.gather(place)[0], lengths)
        self.equal = np.concatenate([self.equal, equal])

    def align(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """For every text of a slice the four :data:`PARTS`, and whether its bytes were kept.

        Each part comes as all values and the place where each text's begin.
        """
        if len(self.index) > CACHED_STRETCHES:
            self._forget()
        starts = np.union1d(space_cuts(data), offsets[:-1][np.diff(offsets) > 0])
        ends = np.append(starts[1:], data.size)[: starts.size]
        slots, new = self.index.place(hash_ranges(data, starts, ends))
        raw = data.tobytes()
        self._learn([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
        text = np.searchsorted(starts, offsets)
        differ = np.concatenate([[0], np.cumsum(~self.equal[slots])])
        gathered = [pool.gather(slots) for pool in self.pools]
        return [(values, begin[text]) for values, begin in gathered], differ[text[1:]] == differ[text[:-1]]


@dataclass
class Fragment:
    """A byte range of a text: open prefix, closed groups (None without a cut), open suffix."""

    prefix: bytes
    closed: list[np.ndarray] | None = None
    suffix: bytes = b""
    equal: bool = True


@dataclass
class Fragments:
    """Makes and composes fragments with one aligner."""

    aligner: PairAligner
    empty: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0, kind) for kind in PARTS.values()])

    def _close(self, stretch: bytes) -> tuple[list[np.ndarray], bool]:
        if not stretch:
            return self.empty, True
        lists, equal = self.aligner.align(np.frombuffer(stretch, np.uint8), np.array([0, len(stretch)]))
        return [values for values, _ in lists], bool(equal[0])

    def read(self, data: bytes) -> Fragment:
        """The fragment of one byte range."""
        cuts = space_cuts(np.frombuffer(data, np.uint8))
        if not cuts.size:
            return Fragment(data)
        first, last = int(cuts[0]), int(cuts[-1])
        closed, equal = self._close(data[first:last])
        return Fragment(data[:first], closed, data[last:], equal)

    def compose(self, parts: list[Fragment]) -> Fragment:
        """The fragment of neighbouring ranges, in order."""
        prefix, suffix, closed, equal = [], [], None, True
        for part in parts:
            equal &= part.equal
            (prefix if closed is None else suffix).append(part.prefix)
            if part.closed is not None:
                if closed is None:
                    closed = []
                else:
                    between, same = self._close(b"".join(suffix))
                    closed.append(between)
                    equal &= same
                closed.append(part.closed)
                suffix = [part.suffix]
        whole = closed and [np.concatenate(lists) for lists in zip(*closed, strict=True)]
        return Fragment(b"".join(prefix), whole, b"".join(suffix), equal)

    def finish(self, whole: Fragment) -> list[np.ndarray]:
        """The lists of a whole text; empty if the bytes of its tokens differ from it."""
        first, equal = self._close(whole.prefix)
        last, same = self._close(whole.suffix)
        if not (whole.equal and equal and same):
            return self.empty
        return [np.concatenate(lists) for lists in zip(first, whole.closed or self.empty, last, strict=True)]


def _align_task(files: tuple[bytes, bytes], range_bytes: int) -> Callable:
    """Aligns short texts, and cuts long ones into byte ranges."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = PairAligner(*files), TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                data, offsets = np.insert(data, offsets[:-1], 32), offsets + np.arange(offsets.size)
                lengths = np.diff(offsets)
                short = (lengths > 1) & (lengths <= range_bytes)
                kept = np.flatnonzero(np.repeat(short, lengths))
                found, equal = aligner.align(data[kept], np.concatenate([[0], np.cumsum(np.where(short, lengths, 0))]))
                n = end - first
                columns = [pa.array(row + np.arange(n)), batch.column(0)[first:end], pa.array(np.zeros(n, np.int64)), pa.nulls(n, pa.binary())]
                for values, begin in found:
                    cells = [pack(values[a:b]) if e else b"" for a, b, e in zip(begin[:-1].tolist(), begin[1:].tolist(), equal.tolist(), strict=True)]
                    columns.append(pa.array(cells, pa.binary()))
                whole = pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "part", "range", *PARTS])
                yield whole.filter(pa.array(lengths <= range_bytes))
                long = [(i, at) for i in np.flatnonzero(lengths > range_bytes).tolist() for at in range(0, int(lengths[i]), range_bytes)]
                for i, at in long:
                    cut = data[offsets[i] + at : min(offsets[i] + at + range_bytes, offsets[i + 1])].tobytes()
                    cells = [pa.array([row + i]), batch.column(0)[first + i : first + i + 1], pa.array([at // range_bytes]), pa.array([cut], pa.binary())]
                    yield pa.RecordBatch.from_arrays([*cells, *[pa.nulls(1, pa.binary())] * 4], whole.schema.names)
                row += n

    return align


FRAGMENT = f"row long, doc_id long, part long, prefix binary, closed boolean, suffix binary, equal boolean, {TOKENS}"


def _fragment_row(row: int, doc_id: int | None, part: int, made: Fragment) -> dict:
    parts = {c: made.closed and pack(made.closed[i]) for i, c in enumerate(PARTS)}
    return {"row": row, "doc_id": doc_id, "part": part, "prefix": made.prefix, "closed": made.closed is not None, "suffix": made.suffix, "equal": made.equal} | parts


def _unpack(cells: list[bytes]) -> list[np.ndarray]:
    ids = [np.frombuffer(cell, "<u2") for cell in cells[:2]]
    return ids + [np.unpackbits(np.frombuffer(cell, np.uint8), count=side.size).astype(bool) for cell, side in zip(cells[2:], ids, strict=True)]


_FRAGMENT_ARROW = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("prefix", pa.binary()), ("closed", pa.bool_()), ("suffix", pa.binary()), ("equal", pa.bool_())]
    + [(c, pa.binary()) for c in PARTS]
)


def _read_ranges(files: tuple[bytes, bytes]) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = Fragments(PairAligner(*files))
        for batch in batches:
            for row, doc_id, part, data in zip(*batch.columns, strict=True):
                made = _fragment_row(row.as_py(), doc_id.as_py(), part.as_py(), fragments.read(data.as_py()))
                yield pa.RecordBatch.from_pylist([made], _FRAGMENT_ARROW)

    return read


def _compose_ranges(files: tuple[bytes, bytes], last: bool) -> Callable:
    def compose(table: pa.Table) -> pa.Table:
        fragments, parts = Fragments(PairAligner(*files)), []
        table = table.sort_by("part").combine_chunks()
        for i in range(table.num_rows):
            cell = {c: table.column(c)[i] for c in table.column_names}
            closed = _unpack([cell[c].as_py() for c in PARTS]) if cell["closed"].as_py() else None
            parts.append(Fragment(cell["prefix"].as_py(), closed, cell["suffix"].as_py(), cell["equal"].as_py()))
        whole = fragments.compose(parts)
        if last:
            whole = Fragment(b"", fragments.finish(whole))
        row, doc_id, part = (table.column(c)[0].as_py() for c in ("row", "doc_id", "part"))
        return pa.Table.from_pylist([_fragment_row(row, doc_id, part // FAN_IN, whole)], _FRAGMENT_ARROW)

    return compose


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Token ids of both tokenizers for every text, cut into the smallest groups of equal bytes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``row`` (a number of its own), ``doc_id``, ``a_ids`` and ``b_ids`` (little-endian unsigned
    16-bit ids), and ``a_ends`` and ``b_ends``, a bit for each token that is 1 where a group ends.
    Special tokens written in a text are plain text. All four are empty for null and empty texts
    and for texts that a tokenizer changes, such as those with U+2581. Texts of any length are
    aligned whole. Repeated rows and ids stay rows of their own, and an empty table gives an empty
    result.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        files = read_ranks(tokenizer_dir), f.read()
    first = store(docs.select("doc_id", "text").mapInArrow(_align_task(files, range_bytes), f"row long, doc_id long, part long, range binary, {TOKENS}"), "aligned-texts")
    short, ranges = first.where("range is null").select("row", "doc_id", *PARTS), first.where("range is not null")
    parts = (ranges.agg(F.max("part")).first()[0] or 0) + 1
    if parts == 1:
        return short
    fragments = ranges.select("row", "doc_id", "part", "range").repartition("row", "part").mapInArrow(_read_ranges(files), FRAGMENT)
    while parts > 1:
        parts = -(-parts // FAN_IN)
        step = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(_compose_ranges(files, parts == 1), FRAGMENT)
        fragments = store(step, "text-fragments")
    return short.union(fragments.select("row", "doc_id", *PARTS))


def _row_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    """Cut aligned rows into runs of bounded size: rows, the values of :data:`PARTS`, and their bounds."""
    columns = [batch.column(batch.schema.get_field_index(c)) for c in PARTS]
    for first, end, *_ in text_slices(columns[0]):
        texts = [_unpack(cells) for cells in zip(*(column[first:end].to_pylist() for column in columns), strict=True)]
        sides = list(zip(*texts, strict=True))
        yield batch[first:end], [np.concatenate(side) for side in sides], [np.cumsum([0, *map(len, side)]) for side in sides]


def _links(values: list[np.ndarray]) -> np.ndarray:
    """The A and B id that end each group, as one number."""
    a, b, a_ends, b_ends = values
    return a[a_ends].astype(np.int64) << 32 | b[b_ends]


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(_links(values), return_counts=True) for _, values, _ in _row_slices(batch)]
        if found:
            pairs, place = np.unique(np.concatenate([pairs for pairs, _ in found]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in found]), pairs.size).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pairs, n], ["pair", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each pair of ids: ``pair`` (A id * 2**32 + B id), ``n``, and
    ``best``, whether no other pair of its B id has a higher count. A link joins the two tokens
    that end a group together."""
    counted = aligned.select(*PARTS).mapInArrow(_count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    return store(counted.withColumn("best", F.col("n") == highest), "link-counts")


@lru_cache(maxsize=1)
def _written(n: int) -> list[bytes]:
    return [f"{i}{mark}".encode() for i in range(n) for mark in ",|;"]


def written_groups(values: list[np.ndarray], bounds: list[np.ndarray]) -> Iterator[bytes]:
    """Each text's groups like ``a1,a2|b1;a3|b2,b3``, in decimal ids."""
    a, b, a_ends, b_ends = values
    codes = np.empty(a.size + b.size, np.int64)
    before_a, before_b = (np.concatenate([[0], np.flatnonzero(ends) + 1]) for ends in (a_ends, b_ends))
    codes[np.arange(a.size) + before_b[np.cumsum(a_ends) - a_ends]] = 3 * a.astype(np.int64) + a_ends
    codes[np.arange(b.size) + before_a[np.cumsum(b_ends) - b_ends + 1]] = 3 * b.astype(np.int64) + 2 * b_ends
    table = _written(1 << int(max(a.max(initial=0), b.max(initial=0))).bit_length())
    ends = (bounds[0] + bounds[1]).tolist()
    for begin, end in zip(ends[:-1], ends[1:], strict=True):
        yield b"".join(map(table.__getitem__, codes[begin:end].tolist()))[:-1]


SUMMARY = "row long, doc_id long, n_a long, n_b long, n_groups long, n_best long, count_sum long, groups_sha256 string, pairs array<long>, times array<long>"


def _summarise(known: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Callable:
    """Sizes, digest and sums over the known pairs of each text; other pairs are listed."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values, bounds in _row_slices(batch):
                links, text = _links(values), np.repeat(np.arange(rows.num_rows), np.diff(bounds[0]))[values[2]]
                at = np.minimum(np.searchsorted(known, links), known.size - 1)
                held = known[at] == links if known.size else np.zeros(links.size, bool)
                sums = [np.bincount(text[held], w[at[held]], rows.num_rows).astype(np.int64) if known.size else np.zeros(rows.num_rows, np.int64) for w in (best, counts)]
                order = np.lexsort((links[~held], text[~held]))
                pairs, owner = links[~held][order], text[~held][order]
                new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1]))[: pairs.size])
                ends = pa.array(np.searchsorted(owner[new], np.arange(rows.num_rows + 1)), pa.int32())
                digests = [hashlib.sha256(w).hexdigest() if w else "" for w in written_groups(values, bounds)]
                sizes = [np.diff(bounds[0]), np.diff(bounds[1]), np.bincount(text, minlength=rows.num_rows)]
                lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (pairs[new], np.diff(np.append(new, pairs.size)))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), *map(pa.array, [*sizes, *sums, digests]), *lists], [c.split()[0] for c in SUMMARY.split(", ")]
                )

    return summarise


def summarise_alignment(aligned: DataFrame) -> DataFrame:
    """Per row of :func:`align_tokens`: token, group and link counts, and a digest of its groups.

    ``n_best`` counts links whose pair is the most frequent of its B id, ties included;
    ``count_sum`` adds the corpus count of every link. Counts of the most frequent pairs reach
    every task, and only links of rarer pairs are joined, so no pair gathers many rows.
    """
    counts = link_counts(aligned)
    sizes = counts.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect()  # 63 rows at most
    held = [s.digits for s in sizes if sum(t["count"] for t in sizes if t.digits >= s.digits) <= FREQUENT_PAIRS]
    top = counts.where(F.length(F.bin("n")) >= min(held, default=64)).toArrow().sort_by("pair")
    known, n, best = (top.column(c).to_numpy() for c in ("pair", "n", "best"))
    summary = aligned.select("row", "doc_id", *PARTS).mapInArrow(_summarise(known, n, best), SUMMARY)
    if len(held) == len(sizes):
        return summary.drop("pairs", "times")
    summary = store(summary, "alignment-summaries")
    rare = summary.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    sums = rare.join(counts, F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_count")
    )
    added = {c: F.col(c) + F.coalesce(more, F.lit(0)) for c, more in (("n_best", F.col("more_best")), ("count_sum", F.col("more_count")))}
    return summary.drop("pairs", "times").join(sums, "row", "left").withColumns(added).drop("more_best", "more_count")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    found = summarise_alignment(align_tokens(read_table(spark, folder, "documents")))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
