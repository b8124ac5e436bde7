"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A source that must grow or keep its size gives each of its
documents the same number of certain whole copies. The rest of the target is one more copy of
some documents, chosen by Pareto order sampling: a document with random number u and inclusion
probability p ranks by the odds of u divided by the odds of p, and the lowest ranks are taken
until their words fill the rest. Longer documents have higher inclusion probabilities, in
proportion to the binary digits of their length, because they hold more connected text.

The cut in the ranking is found without sorting: sums per range of ranks say in which range the
cut lies, and that range is divided again. Every task sums its own rows first, so a source may
hold any share of all rows. What is known of each source is kept as a Parquet table, whose size tells
Spark whether to broadcast it. All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table, settle, store
from bazaar.operators.ranking import global_rank

MOST_COPIES = 3
RANGES = 1 << 12
"""Ranges that each pass over the ranks divides the last one into."""

PASSES = 4
EXACT = "decimal(38,0)"


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sources: DataFrame, most: int) -> DataFrame:
    """Add ``target``: the total of ``size``, shared by ``weight`` with at most ``most`` times each size.

    What is cut off is shared again among the others, until no target is above its limit.
    """
    size, weight = F.col("size").cast(EXACT) * most, F.col("weight").cast(EXACT)
    total, free = sources.agg(F.sum("size"), F.sum("weight")).first()
    full, left = F.lit(False), total
    while total:
        full = size * F.lit(free).cast(EXACT) <= weight * F.lit(left).cast(EXACT)
        cut, still = sources.agg(F.sum(F.when(full, size)), F.sum(F.when(~full, F.col("weight")))).first()
        if (total - int(cut or 0), still) == (left, free):
            break
        left, free = total - int(cut or 0), still
    shared = F.col("weight") * F.lit(float(left or 0)) / F.lit(float(free or 1))
    return sources.withColumn("target", F.when(full, size.cast("double")).otherwise(shared))


def _digits(size: Column) -> Column:
    return F.length(F.bin(size))


def _rank(random_bits: Column, size: Column, slope: Column) -> Column:
    """The Pareto rank of a document, mapped from odds to 48 bits without changing its order."""
    u = (F.shiftrightunsigned(random_bits, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    p = F.least(F.lit(1.0), _digits(size) * slope)
    ranked = u * (1 - p) / (u * (1 - p) + p * (1 - u))
    return F.least(F.floor(ranked * F.lit(float(RANGES**PASSES))), F.lit(RANGES**PASSES - 1))


def _slopes(bands: DataFrame, sources: DataFrame) -> DataFrame:
    """(source, slope): inclusion probabilities are slope times binary digits, at most 1.

    Longer documents reach 1 first. The slope is that of the first length band that doesn't.
    """
    longest_first = Window.partitionBy("source").orderBy(F.desc("digits"))
    held = sources.select(F.col("source").alias("__source"), "rest")
    above = F.sum("words").over(longest_first) - F.col("words")
    below = F.sum(F.col("digits") * F.col("words")).over(longest_first.rowsBetween(0, Window.unboundedFollowing))
    steps = bands.where("words > 0").join(held, F.col("source").eqNullSafe(F.col("__source")))
    steps = steps.withColumn("slope", (F.col("rest") - above) / below)
    return steps.where("digits * slope < 1").groupBy("source").agg(F.max_by("slope", "digits").alias("slope"))


def _cuts(ranked: DataFrame, sources: DataFrame) -> DataFrame:
    """(source, cut): the documents ranked before the cut come closest to the source's rest."""
    state = sources.select(F.col("source").alias("__source"), "slope", "rest", F.lit(0).cast("long").alias("cut"), F.lit(0.0).alias("before"))
    order = Window.partitionBy("__source").orderBy("range")
    for level in reversed(range(PASSES)):
        width = RANGES**level
        at = F.floor((_rank(F.col("bits"), F.col("size"), F.col("slope")) - F.col("cut")) / width)
        held = ranked.join(state, F.col("source").eqNullSafe(F.col("__source"))).withColumn("range", at)
        held = held.where(F.col("range").between(0, RANGES - 1)).groupBy("__source", "slope", "rest", "cut", "before", "range")
        sums = held.agg(F.sum("size").alias("words")).withColumn("end", F.col("before") + F.sum("words").over(order))
        reached = sums.where("end >= rest").groupBy("__source", "slope", "rest").agg(F.min_by(F.struct("cut", "range", "end", "words"), "range").alias("at"))
        state = store(
            reached.select(
                "__source", "slope", "rest", (F.col("at.cut") + F.col("at.range") * width).alias("cut"),
                (F.col("at.end") - F.col("at.words")).alias("before"), F.col("at.end").alias("end"),
            ),
            "source-cuts",
        )
    nearer = (F.col("end") - F.col("rest") <= F.col("rest") - F.col("before")).cast("long")
    return state.select("__source", (F.col("cut") + nearer).alias("cut"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Say how often a mix of all sources takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Sources in code-point order, null last,
    weigh ``weights``, which repeat. Together they take as many words as ``docs`` has, each at
    most ``most`` times its own. Returns ``docs`` with ``size`` (words), ``source_size``,
    ``target`` (words that the source should give), ``copies`` (0 to ``most``) and ``taken``
    (size times copies); columns of these names are replaced.

    The choice depends on ``seed``, ids and texts alone, so reruns agree. A source misses its
    target by at most half of the document at the cut. Null, empty and wordless texts have size
    0 and are never copied more than their source's certain copies. A null id is a value like
    others. Rows that repeat both id and text share a rank and are taken together. Texts of any
    length are counted whole. An empty table gives an empty result.
    """
    bits = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = store(docs.select("source", word_count().alias("size"), bits.alias("bits")).where("size > 0"), "document-sizes")
    bands = settle(sized.groupBy("source", _digits(F.col("size")).alias("digits")).agg(F.sum("size").alias("words")))
    names = docs.select("source").distinct().join(
        bands.groupBy(F.col("source").alias("__source")).agg(F.sum("words").alias("words")), F.col("source").eqNullSafe(F.col("__source")), "left"
    )
    ranked = global_rank(names.select("source", F.coalesce("words", F.lit(0)).alias("size")), F.asc_nulls_last("source"), "place")
    cycle = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = share_out(settle(ranked.select("source", "size", cycle.cast("long").alias("weight"))), most)
    sources = sources.withColumn("certain", F.coalesce(F.floor(F.try_divide("target", "size")), F.lit(0)))
    sources = settle(sources.withColumn("rest", F.col("target") - F.col("certain") * F.col("size")))

    slopes = _slopes(bands, sources).withColumnRenamed("source", "__source")
    same = F.col("source").eqNullSafe(F.col("__source"))
    sloped = store(sources.join(slopes, same, "left").drop("__source"), "source-shares")
    cuts = _cuts(sized, sloped.where("rest > 0 and slope > 0"))
    plan = sloped.join(cuts, same, "left").select(
        F.col("source").alias("__source"), F.struct("size", "target", "certain", "slope", "cut").alias("__plan")
    )

    extra = F.coalesce(_rank(bits, F.col("size"), F.col("__plan.slope")) < F.col("__plan.cut"), F.lit(False)) & (F.col("size") > 0)
    mixed = docs.withColumn("size", word_count()).join(store(plan, "source-plan"), same)
    mixed = mixed.withColumn("copies", F.col("__plan.certain") + extra.cast("long"))
    return mixed.withColumns(
        {"source_size": F.col("__plan.size"), "target": F.col("__plan.target"), "taken": F.col("size") * F.col("copies")}
    ).drop("__source", "__plan")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` takes it."""
    plain = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", "text", "source")
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return mix_sources(plain, **options).select("row", F.explode(copies)).select("row.*")


def mixed_source_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of its sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
