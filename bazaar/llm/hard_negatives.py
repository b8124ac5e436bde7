"""Hard negatives from embeddings: rows of another label that score almost as high as a positive.

All rows are laid out once along a Hilbert curve, label by label, in Parquet blocks of a few
hundred vectors. Each block has a zone map, the least and greatest value of every dimension. For
an anchor a and a zone map, interval arithmetic bounds every inner product inside the block: the
upper bound takes the greatest value where a is positive and the least where it is negative.
Blocks whose bounds miss all score windows of a group of anchors are never read for it.

First every anchor looks for its positives, the best rows of its own label; those of its own
block give it a score to beat. Each positive then opens a window of scores, and the best rows of
other labels inside the window are the hard negatives. Scores are exact integers, and results
equal a full search; zone maps only decide what is read. They exclude much where vectors form
clusters, and little where they fill many dimensions evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table, store

BLOCK_ROWS = 512
GROUP_ANCHORS = 1 << 18
"""Anchors that meet blocks together; more anchors form several groups."""

PART_ROWS = (1 << 12, 1 << 18)
"""Least and most rows of the blocks that one task compares with a group of anchors."""

PAGE_ZONES = 1 << 16
"""Zone maps that one task compares with a group of anchors."""

STEP_ANCHORS = 1 << 11
CURVE_BITS = 3
CURVE_SAMPLE = 10_000
"""About how many rows set the middle and spread of each dimension for the curve; they never change the result."""

POINT = "id long, label long, anchor boolean, key binary, vector binary"
BLOCK = "block long, label long, n int, ids binary, anchors binary, vectors binary, low binary, high binary"
QUERY = "row long, id long, label long, vector binary, lows array<double>, highs array<double>"
FOUND = "row long, window int, id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with ``bits``-bit coordinates (points x dimensions).

    Returns each place as big-endian bytes, most significant first.
    """
    x, dimensions = cells.astype(np.int64).T.copy(), cells.shape[1]
    for level in range(bits - 1, 0, -1):  # undo the turns and flips of each larger cube
        low = (1 << level) - 1
        for axis in range(dimensions):
            inside = (x[axis] >> level & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[axis] ^= swap
    for axis in range(1, dimensions):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    planes = [(x ^ flip) >> level & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector inside each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """Binary cells of 32-bit integers as one matrix of doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dimensions).astype(np.float64)


def _place_task(scale: int, middle: np.ndarray, spread: np.ndarray) -> Callable:
    """Integer vectors, padded with zeros, and their places on the curve."""
    dimensions = middle.size
    widest = np.argsort(-spread, kind="stable")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            sizes = lists.value_lengths().to_numpy()
            x = np.zeros((batch.num_rows, dimensions))
            x[np.arange(dimensions) < sizes[:, None]] = np.floor(lists.flatten().to_numpy().astype(np.float64) * scale)
            if np.abs(x).max(initial=0) >= 1 << 31:
                raise ValueError("a component times the scale does not fit in 32 bits")
            level = (x - middle) / np.where(spread > 0, 4 * spread, 1) + 0.5
            cells = np.clip(level * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)[:, widest]
            keys, vectors = hilbert_keys(cells, CURVE_BITS), x.astype("<i4")
            columns = [[row.tobytes() for row in rows] for rows in (keys, vectors)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(c, pa.binary()) for c in columns)], ["id", "label", "anchor", "key", "vector"])

    return place


def _block_task(dimensions: int) -> Callable:
    """Cut sorted points into blocks of one label; a row that repeats the one before goes."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, last = TaskContext.get().partitionId() << 24, None, None

        def cut(points: pa.Table) -> pa.RecordBatch:
            nonlocal number
            x = _vectors(points.column("vector"), dimensions).astype("<i4")
            ids, anchors = (points.column(c).to_numpy() for c in ("id", "anchor"))
            cells = [number, points.column("label")[0].as_py(), points.num_rows, ids.astype("<i8").tobytes(), anchors.tobytes(), x.tobytes()]
            cells += [x.min(axis=0).tobytes(), x.max(axis=0).tobytes()]
            number += 1
            types = [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(cells, types, strict=True)], [c.split()[0] for c in BLOCK.split(", ")])

        for batch in batches:
            rows = list(zip(*(batch.column(i).to_pylist() for i in (0, 1, 4)), strict=True))
            new = [row != before for row, before in zip(rows, [last, *rows[:-1]], strict=True)]
            last = rows[-1] if rows else last
            points = pa.Table.from_batches([batch.filter(pa.array(new, pa.bool_()))])
            held = (pa.concat_tables([held, points]) if held else points).combine_chunks()
            labels = held.column("label").to_numpy()
            ends = [*(np.flatnonzero(np.diff(labels)) + 1).tolist(), labels.size]
            begin = 0
            for end in ends:
                while end - begin >= BLOCK_ROWS or end > begin and end < labels.size:
                    size = min(BLOCK_ROWS, end - begin)
                    yield cut(held[begin : begin + size])
                    begin += size
            held = held[begin:]
        if held:
            yield cut(held)

    return blocks


def vector_blocks(rows: DataFrame, is_anchor: Column, scale: int) -> tuple[DataFrame, int]:
    """The blocks of all usable rows of ``rows``, and their number of dimensions."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = usable.select("vec_id", F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>"))
    n, dimensions = usable.agg(F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))).first()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n // CURVE_SAMPLE))) == 0
    sample = usable.where(chosen).select("embedding").limit(2 * CURVE_SAMPLE).collect()
    known = np.zeros((max(1, len(sample)), dimensions))
    for row, (vector,) in zip(known, sample, strict=False):
        row[: len(vector)] = vector
    placed = usable.mapInArrow(_place_task(scale, known.mean(axis=0) * scale, known.std(axis=0) * scale), POINT)
    order = ["label", "key", "id", "vector"]
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return store(ranged.mapInArrow(_block_task(dimensions), BLOCK), "vector-blocks"), dimensions


def _anchor_task(dimensions: int, most: int) -> Callable:
    """The anchors of each block, with the score of their last positive inside the block."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, label, ids, flags, vectors in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4, 5)), strict=True):
                at = np.flatnonzero(np.frombuffer(flags, bool))
                x, ids = np.frombuffer(vectors, "<i4").reshape(-1, dimensions), np.frombuffer(ids, "<i8")
                scores = x[at].astype(np.float64) @ x.T.astype(np.float64)
                scores[np.arange(at.size), at] = -np.inf
                floors = np.sort(scores, axis=1)[:, -most] if x.shape[0] > most else np.full(at.size, -np.inf)
                columns = [pa.array((block << 10) + at), pa.array(ids[at]), pa.array(np.full(at.size, label)), pa.array([x[i].tobytes() for i in at], pa.binary())]
                windows = [pa.array([[v] for v in side.tolist()], pa.list_(pa.float64())) for side in (floors, np.full(at.size, np.inf))]
                yield pa.RecordBatch.from_arrays([*columns, *windows], [c.split()[0] for c in QUERY.split(", ")])

    return anchors


def _windows(queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper scores, anchors x windows; missing windows are empty."""
    sides = []
    for name, missing in (("lows", np.inf), ("highs", -np.inf)):
        lists = queries.column(name).combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        side = np.full((sizes.size, int(sizes.max(initial=0))), missing)
        side[np.arange(side.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        sides.append(side)
    return sides[0], sides[1]


def _choose_blocks(dimensions: int, same_label: bool) -> Callable:
    """Blocks that may hold a score inside some window of some anchor of a group."""

    def choose(queries: pa.Table, zones: pa.Table) -> pa.Table:
        needed = np.zeros(zones.num_rows, bool)
        if queries.num_rows and zones.num_rows:
            low, high = (_vectors(zones.column(c), dimensions) for c in ("low", "high"))
            labels = zones.column("label").to_numpy()
            for at in range(0, queries.num_rows, STEP_ANCHORS):
                some = queries[at : at + STEP_ANCHORS]
                least, greatest = score_bounds(_vectors(some.column("vector"), dimensions), low, high)
                fits = (some.column("label").to_numpy()[:, None] == labels) == same_label
                for lows, highs in zip(*(side.T for side in _windows(some)), strict=True):
                    needed |= (fits & (greatest >= lows[:, None]) & (least <= highs[:, None])).any(axis=0)
        return zones.filter(pa.array(needed)).select(["group", "block"])

    return choose


def _best(found: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` of each (anchor, window): higher scores first, then smaller ids."""
    found = found[np.lexsort((found["id"], -found["score"], found["window"], found["at"]))]
    new = np.append(True, (found["at"][1:] != found["at"][:-1]) | (found["window"][1:] != found["window"][:-1]))[: found.size]
    first = np.flatnonzero(new)
    place = np.arange(found.size) - np.repeat(first, np.diff(np.append(first, found.size)))
    return found[place < most]


PAIR = np.dtype([("at", "i8"), ("window", "i4"), ("id", "i8"), ("score", "i8")])


def _search_blocks(dimensions: int, same_label: bool, most: int) -> Callable:
    """The best scores inside each window among the blocks of one part."""

    def search(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        results = []
        for at in range(0, queries.num_rows if blocks.num_rows else 0, STEP_ANCHORS):
            some = queries[at : at + STEP_ANCHORS]
            anchors, labels, rows = _vectors(some.column("vector"), dimensions), some.column("label").to_numpy(), some.column("row").to_numpy()
            lows, highs = _windows(some)
            best = np.zeros(0, PAIR)
            for number, label, ids, vectors, *box in zip(*(blocks.column(c).to_pylist() for c in ("block", "label", "ids", "vectors", "low", "high")), strict=True):
                least, greatest = (b[:, 0] for b in score_bounds(anchors, *(np.frombuffer(b, "<i4").astype(np.float64)[None] for b in box)))
                open_windows = (greatest[:, None] >= lows) & (least[:, None] <= highs)
                asked = np.flatnonzero(((labels == label) == same_label) & open_windows.any(axis=1))
                if not asked.size:
                    continue
                ids = np.frombuffer(ids, "<i8")
                scores = anchors[asked] @ np.frombuffer(vectors, "<i4").reshape(-1, dimensions).T.astype(np.float64)
                own = rows[asked] - (number << 10)
                inside = np.flatnonzero((own >= 0) & (own < ids.size))
                scores[inside, own[inside]] = np.nan
                new = [best]
                for window in range(lows.shape[1]):
                    row, column = np.nonzero((scores >= lows[asked, window, None]) & (scores <= highs[asked, window, None]))
                    hits = np.zeros(row.size, PAIR)
                    hits["at"], hits["window"], hits["id"], hits["score"] = asked[row], window, ids[column], scores[row, column]
                    new.append(hits)
                best = _best(np.concatenate(new), most)
                first, last = best[: max(0, best.size - most + 1)], best[most - 1 :]
                full = last[(first["at"] == last["at"]) & (first["window"] == last["window"])]
                lows[full["at"], full["window"]] = full["score"]
            results.append(pa.table({"row": rows[best["at"]], "window": best["window"], "id": best["id"], "score": best["score"]}))
        return pa.concat_tables(results) if results else pa.table({"row": pa.array([], pa.int64()), "window": pa.array([], pa.int32()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})

    return search


def _search(queries: DataFrame, blocks: DataFrame, sizes: tuple[int, int, int], same_label: bool, most: int) -> DataFrame:
    """(row, window, id, score, rank): the best rows inside every window of every query."""
    dimensions, n_rows, n_queries = sizes
    groups = -(-n_queries // GROUP_ANCHORS)
    bounds = queries.agg(F.percentile_approx("row", [i / groups for i in range(1, groups)])).first()[0] if groups > 1 else []
    grouped = queries.withColumn("group", sum(((F.col("row") > b).cast("int") for b in bounds), F.lit(0)))
    part_rows = min(PART_ROWS[1], max(PART_ROWS[0], n_rows // BLOCK_ROWS))
    parts, pages = -(-n_rows // part_rows), -(-n_rows // (BLOCK_ROWS * PAGE_ZONES))

    def copied(df: DataFrame, name: str, n: int) -> DataFrame:
        return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(n)).cast("int").alias(name)

    zones = copied(blocks.select("block", "label", "low", "high", dealt("page", pages)), "group", groups)
    needed = copied(grouped, "page", pages).groupBy("group", "page").cogroup(zones.groupBy("group", "page"))
    needed = store(needed.applyInArrow(_choose_blocks(dimensions, same_label), "group int, block long"), "needed-blocks")
    read = blocks.join(needed, "block").select("group", dealt("part", parts), "block", "label", "ids", "vectors", "low", "high")
    found = copied(grouped, "part", parts).groupBy("group", "part").cogroup(read.groupBy("group", "part"))
    found = found.applyInArrow(_search_blocks(dimensions, same_label, most), FOUND)
    best = Window.partitionBy("row", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """The best-scoring rows of other labels just below each positive of each anchor.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Components
    count as ``floor(scale * x)``, and a score is the inner product of these integers. The
    positives of an anchor are the ``positives`` best other rows of its label. For each of them,
    the ``negatives`` best rows of other labels are returned whose score is between the two
    ``percent`` of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Ties go to the smaller ``vec_id``. Rows with a null label or vector, or with a null or
    non-finite component, take no part; shorter vectors count as filled up with zeros. Rows that
    repeat id, label and vector count once; other rows that share an id are rows of their own.
    A null ``is_anchor`` is no anchor. Without anchors, positives or negatives, the result is
    empty.
    """
    blocks, dimensions = vector_blocks(rows, is_anchor, scale)
    anchors = store(blocks.mapInArrow(_anchor_task(dimensions, positives), QUERY), "anchors")
    n_rows, n_anchors = blocks.agg(F.sum("n")).first()[0] or 1, max(1, anchors.count())
    sizes = dimensions, n_rows, n_anchors
    best = store(_search(anchors, blocks, sizes, True, positives), "positives").select("row", (F.col("rank") - 1).alias("window"), "id", "score")

    low, high = (side(F.col("score") * share / 100).cast("double") for side, share in zip((F.ceil, F.floor), percent, strict=True))
    windows = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("window", low.alias("low"), high.alias("high")))).alias("w"))
    queries = anchors.drop("lows", "highs").join(windows, "row").select(
        "row", "id", "label", "vector", F.col("w.low").alias("lows"), F.col("w.high").alias("highs")
    )
    found = _search(store(queries, "score-windows"), blocks, sizes, False, negatives)
    found = found.select("row", "window", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"), "rank")
    owned = best.join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
    return found.join(owned, ["row", "window"]).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("rank").cast("int").alias("rank"), "negative_id", F.col("score").alias("positive_score"), "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth row; every seventh row has a wrong label on purpose."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
