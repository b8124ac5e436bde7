"""Near-duplicate documents: an exact similarity join on sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a threshold. Similar
sets of sizes a and b differ in at most H = (a + b)(1 - t) / (1 + t) n-grams. The hash space
is cut into more than H segments, so by the pigeonhole principle two similar sets agree in
whole segments; equal segment subsets are the candidates and every candidate pair is then
verified on the whole texts. The number of segments follows the size band of the larger set.
Very small sets, where H is at most 1, use a single segment and its one-deletion
neighbourhood instead: two halves of a few n-grams each would match too often.

Cost-based allocation: each set indexes only the H + 1 cheapest of its segment subsets. The
cheapest are those with the most n-grams that are not frequent in the corpus, as they match
fewest other documents. Cost depends on the subset alone, so both sides of a similar pair
rank a common subset alike and at least one common subset is indexed by both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.tables import read_table, settle, store
from bazaar.llm.words import mix, shingle_sets, text_slices

FREQUENT_LIMIT = 1 << 17
"""Most frequent n-grams kept to rank segments; they steer cost, never the result."""

LISTED_SETS = 32
"""Sets that share a key are compared pair by pair up to this many, and in blocks beyond it."""

HUB_SETS = 64
"""Sets of a cluster that all its others are compared with first."""

SALTS = 16
"""Tasks that the sets sharing one key are dealt to."""

BLOCK_SETS = 512
BLOCK_GRAMS = 400_000
BAND_GROWTH = 1.6


class Segments:
    """How sets of each size are cut into segments at a threshold in percent."""

    def __init__(self, percent: int, frequent: np.ndarray):
        if not 1 <= percent <= 99:
            raise ValueError("percent must be from 1 to 99")
        self.percent, self.frequent = percent, frequent
        self.tops = [-(-(100 + percent) // (100 - percent)) - 1]

    def differences(self, total: int) -> int:
        """The most n-grams in which two similar sets of ``total`` elements together differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """(band, largest partner) for each band that holds the larger set of a similar pair."""
        largest = size * 100 // self.percent
        while self.tops[-1] < largest:
            self.tops.append(int(self.tops[-1] * BAND_GROWTH) + 1)
        low = 0
        for band, top in enumerate(self.tops):
            if max(size, low + 1) <= min(top, largest):
                yield band, min(top, largest)
            low = top

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """The keys under which a sorted set is indexed."""
        size, mixed, found = grams.size, mix(grams), []
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(mixed, out=total[1:])
        usual = np.zeros(size + 1, np.int64)
        if self.frequent.size:
            at = np.minimum(np.searchsorted(self.frequent, grams), self.frequent.size - 1)
            np.cumsum(self.frequent[at] == grams, out=usual[1:])
        for band, partner in self.bands(size):
            if band == 0:
                found.append(mix(total[-1:]))
                if self.differences(2 * size - 1):
                    found.append(mix(total[-1] - mixed))
                continue
            most = self.differences(2 * self.tops[band])
            segments = most + 2 + most // 6
            place = ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            cut = np.searchsorted(place, np.arange(segments + 1, dtype=np.uint64))
            salt = np.arange(segments, dtype=np.uint64) + np.uint64(band << 40)
            keys = mix((total[cut[1:]] - total[cut[:-1]]) ^ mix(salt))
            held = cut[1:] - cut[:-1]
            rare = held - (usual[cut[1:]] - usual[cut[:-1]])
            found.append(keys[np.lexsort((keys, -held, -rare))[: self.differences(size + partner) + 1]])
        return np.concatenate(found)


def _frequent_in_task(words: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, data, offsets in text_slices(batch.column(0)):
                sets = {grams.tobytes(): grams for grams in shingle_sets(data, offsets, words)}
                grams, n = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]), return_counts=True)
                often = n >= max(4, len(sets) // 100)
                yield pa.RecordBatch.from_arrays([grams[often].view(np.int64), n[often]], ["gram", "n"])

    return count


def frequent_grams(docs: DataFrame, words: int) -> np.ndarray:
    """The n-grams found in the most distinct texts, at most ``FREQUENT_LIMIT`` of them.

    Every text is counted; each task drops n-grams that are rare within its own texts.
    """
    counted = docs.select("text").mapInArrow(_frequent_in_task(words), "gram long, n long")
    top = counted.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT_LIMIT)
    return np.sort(np.array([r[0] for r in top.select("gram").collect()], np.int64).view(np.uint64))


def _index_texts(words: int, segments: Segments) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                sizes, nodes, keys = [], [], []
                for grams in shingle_sets(data, offsets, words):
                    node = int(mix(mix(grams).sum(keepdims=True)).view(np.int64)[0]) if grams.size else None
                    sizes.append(grams.size)
                    nodes.append(node)
                    new = node is not None and node not in seen
                    keys.append(segments.keys(grams).view(np.int64) if new else np.zeros(0, np.int64))
                    seen.add(node)
                ends = np.cumsum([0, *map(len, keys)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first:end],
                        pa.array(sizes, pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys))),
                        batch.column(2)[first:end],
                    ],
                    ["doc_id", "n_shingles", "node", "keys", "text_hash"],
                )

    return index


def _set_rows(words: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                grams = [g.view(np.int64) for g in shingle_sets(data, offsets, words)]
                ends = pa.array(np.cumsum([0, *map(len, grams)]), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.ListArray.from_arrays(ends, np.concatenate(grams))], ["node", "grams"])

    return read


def similar_in_blocks(left: pa.ListArray, right: pa.ListArray, percent: int) -> np.ndarray:
    """Which sets of two blocks are similar, as a matrix, from products of membership matrices."""
    sides = [(b.flatten().to_numpy(), b.value_lengths().to_numpy().astype(np.int64)) for b in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    places = []
    for grams, sizes in sides:
        at = np.searchsorted(common, grams)
        held = at < common.size
        held[held] = common[at[held]] == grams[held]
        places.append((np.repeat(np.arange(sizes.size), sizes)[held], at[held], sizes))
    both = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, common.size, 4096):
        parts = []
        for owner, at, sizes in places:
            chosen = (at >= low) & (at < low + 4096)
            parts.append(np.zeros((sizes.size, min(4096, common.size - low)), np.float32))
            parts[-1][owner[chosen], at[chosen] - low] = 1
        both += parts[0] @ parts[1].T
    shared = np.rint(both).astype(np.int64)
    return 100 * shared >= percent * (places[0][2][:, None] + places[1][2][None, :] - shared)


def spanning_links(similar: np.ndarray) -> Iterator[tuple[int, int, bool]]:
    """Links (row, other, other is a row) that connect what the matrix connects, one per member."""
    waiting = similar.any(axis=1)
    while waiting.any():
        root = int(waiting.argmax())
        rows, columns = np.zeros_like(waiting), similar[root]
        while True:
            reached = similar[:, columns].any(axis=1)
            if (reached == rows).all():
                break
            rows, columns = reached, columns | similar[reached].any(axis=0)
        yield from ((root, int(r), True) for r in np.flatnonzero(rows))
        yield from ((root, int(c), False) for c in np.flatnonzero(columns))
        waiting &= ~rows


def _link_blocks(percent: int) -> Callable:
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        own, low, high = (table.column(c).to_numpy() for c in ("own", "low", "high"))
        left, right = (table.filter(pa.array(own == block)) for block in (low, high))
        sides = [t.column("grams").combine_chunks() for t in (left, right)]
        nodes = [t.column("node").to_numpy() for t in (left, right)]
        if not all(map(len, sides)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        links = [(nodes[0][a], nodes[0 if is_row else 1][b]) for a, b, is_row in spanning_links(similar_in_blocks(*sides, percent))]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return link


def _shared_buckets(indexed: DataFrame) -> DataFrame:
    """(bucket, node): sets that share a key; keys shared by the same sets form one bucket."""
    keyed = indexed.select(F.explode("keys").alias("key"), "node")
    repeated = keyed.groupBy("key").count().where("count > 1").select("key")
    members = store(keyed.join(repeated, "key", "left_semi").distinct(), "segment-members")
    buckets = store(
        members.groupBy("key")
        .agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("sum"))
        .where("n > 1")
        .select("key", F.xxhash64("n", "sum").alias("bucket")),
        "segment-buckets",
    )
    return store(members.join(buckets, "key").select("bucket", "node").distinct(), "segment-groups")


def _in_blocks(members: DataFrame, name: str) -> DataFrame:
    """Deal the sets of each cluster to blocks of bounded size: ``name``, and the number of blocks."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.size("grams")) / BLOCK_GRAMS))
    sizes = store(members.groupBy("label").agg(blocks.alias(f"{name}_blocks")), f"{name}-sizes")
    return members.join(sizes, "label").withColumn(name, F.pmod(F.xxhash64("node"), f"{name}_blocks"))


def _copied(df: DataFrame, name: str) -> DataFrame:
    """One copy of every row for each block of the other side."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.col(f"{name}_blocks") - 1)))


def _compare(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of two sides with the same ``label``, ``low`` and ``high`` block."""
    high = -1 - F.col("high")  # so that a block number names one side
    columns = "label", "low", high.alias("high"), "node", "grams"
    both = left.select(*columns, F.col("low").alias("own")).union(right.select(*columns, high.alias("own")))
    return both.groupBy("label", "low", "high").applyInArrow(_link_blocks(percent), "a long, b long")


def _link_clusters(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of each cluster (``label``, ``node``, ``grams``).

    All sets are compared with a few hubs first. In a cluster of near copies that links almost
    all of them, and pairs within the largest connected part need no comparison. What is left
    outside it is compared with the whole cluster, block against block: no pair becomes a row, and
    each pair of blocks returns at most one link per set.
    """
    whole = store(_in_blocks(members, "low"), "cluster-members")
    order = Window.partitionBy("label").orderBy(F.xxhash64("node"), "node")
    hubs = whole.select("label", "node", "low_blocks").withColumn("place", F.row_number().over(order)).where(F.col("place") <= HUB_SETS)
    hubs = whole.select("node", "grams").join(hubs, "node")
    none = F.lit(0).alias("high")
    links = settle(_compare(whole.select("label", "low", none, "node", "grams"), _copied(hubs, "low").select("label", "low", none, "node", "grams"), percent))

    parts = whole.select("label", "node").join(connected_components(links).withColumnRenamed("label", "part"), "node")
    largest = parts.groupBy("label", "part").count().groupBy("label").agg(F.max_by("part", F.struct("count", "part")).alias("part"))
    core = store(parts.join(largest, ["label", "part"]).select("node"), "cluster-cores")
    outside = store(_in_blocks(whole.select("label", "node", "grams").join(core, "node", "left_anti"), "high"), "cluster-rests")
    sizes = outside.select("label", "high_blocks").distinct()
    all_blocks = whole.select("label", "low_blocks").distinct()
    rest = _compare(_copied(whole.join(sizes, "label"), "high"), _copied(outside.join(all_blocks, "label"), "low"), percent)
    return links.union(rest)


def _link_sets(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets among those sharing a bucket.

    Small buckets list their pairs. Large buckets that overlap are merged into clusters.
    """
    sized = settle(groups.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("hub")))
    crowded = sized.where(F.col("n") > LISTED_SETS).select("bucket", "hub", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = groups.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int"))
    listed = salted.join(crowded, ["bucket", "salt"], "left_anti")
    pairs = listed.select("bucket", F.col("node").alias("a")).join(listed.select("bucket", F.col("node").alias("b")), "bucket")
    pairs = settle(pairs.where("a < b").select("a", "b").distinct())
    left, right = (sets.select(F.col("node").alias(c), F.col("grams").alias(f"grams_{c}")) for c in "ab")
    shared, total = F.size(F.array_intersect("grams_a", "grams_b")), F.size("grams_a") + F.size("grams_b")
    close = pairs.join(right, "b").join(left, "a").where(100 * shared >= percent * (total - shared)).select("a", "b")

    clusters = connected_components(salted.join(crowded, ["bucket", "salt"]).select(F.col("hub").alias("a"), F.col("node").alias("b")))
    return settle(close.union(_link_clusters(clusters.join(sets, "node"), percent)))


def _nulls_last(doc_id: str) -> Column:
    """An order of ids in which a text without one comes after all others."""
    return F.coalesce(doc_id, F.lit((1 << 63) - 1))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are lower-cased in
    A-Z; a text of fewer than ``words`` words has its whole word sequence as its one n-gram.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id``,
    the smallest ``doc_id`` reachable over links, ``text_hash``, which tells texts of a repeated
    ``doc_id`` apart, and ``is_first``, which marks one text of each component. Null, empty and
    wordless texts have size 0, link with nothing and are first. Repeated rows and copies share
    a component. A null ``doc_id`` is kept and never names a component of others. An empty
    table gives an empty result.
    """
    segments = Segments(percent, frequent_grams(docs, words))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    indexed = store(
        texts.mapInArrow(_index_texts(words, segments), "doc_id long, n_shingles long, node long, keys array<long>, text_hash long"),
        "indexed-texts",
    )
    firsts = indexed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min_by("text_hash", _nulls_last("doc_id")).alias("first_text")
    )
    groups = _shared_buckets(indexed)
    wanted = groups.select("node").distinct().join(firsts, "node")
    wanted = settle(wanted.select("node", "first_id", "first_text"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_text"))
    chosen = texts.join(wanted, same).dropDuplicates(["node"]).select("node", "text")
    sets = store(chosen.mapInArrow(_set_rows(words), "node long, grams array<long>"), "candidate-sets")
    labels = connected_components(_link_sets(groups, sets, percent))
    placed = firsts.join(labels, "node", "left").select("node", "first_id", "first_text", F.coalesce("label", "node").alias("label"))
    placed = store(placed, "set-labels")
    lowest = placed.groupBy("label").agg(F.min("first_id").alias("component"), F.min_by("first_text", _nulls_last("first_id")).alias("component_text"))
    components = store(placed.join(lowest, "label").select("node", "component", "component_text"), "set-components")
    is_first = F.col("component_text").isNull() | (F.col("component").eqNullSafe(F.col("doc_id")) & (F.col("component_text") == F.col("text_hash")))
    return indexed.drop("keys").join(components, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "text_hash", is_first.alias("is_first")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word n-grams."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85).drop("text_hash", "is_first")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Repeated rows count as one document, and different texts under one id, or under none, as
    several. Documents without words are in no group and stay.
    """
    extra = similar_documents(docs).where("not is_first").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    keyed = docs.withColumn("__text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    return keyed.join(extra, same, "left_anti").dropDuplicates(["doc_id", "__text_hash"]).drop("__text_hash")
