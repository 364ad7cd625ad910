"""A corpus mixed from its sources to target weights, by Pareto order sampling.

A source that shall give more words than it has is taken whole as often as that is certain; the
fraction that remains is drawn. Each document gets a random number from its id and text; its odds,
divided by the odds with which the document shall be included, rank the documents of a source. The
first ones of each size class, up to its share of the wanted words, are a sample of fixed size with these
unequal probabilities. Long documents are drawn first, so that shorter ones can fill what they leave.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscan.llm.ordering import running_totals

MOST_COPIES = 3


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``target`` words for each row (source, source_size, weight) of ``sizes``, one row per source.

    All sources together keep their total; each gets a share by weight, at most ``most_copies`` times its
    own size, and what is cut off is shared again by weight. Sources are sorted by the share at
    which they reach their limit; running sums then give the share that all others receive.
    """
    limit = F.col("source_size") * most_copies
    by_share = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before, rest = by_share.rowsBetween(Window.unboundedPreceding, -1), by_share.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.col("full")) / F.col("open")
    steps = sizes.withColumn("limit", limit).select(
        "*", F.coalesce(F.sum("limit").over(before), F.lit(0)).alias("full"), F.sum("weight").over(rest).alias("open"),
        F.sum("source_size").over(Window.partitionBy()).alias("total"))
    # Taking out a source raises the level as long as that source is full, and lowers it from then on.
    reached = F.max(level).over(Window.partitionBy())
    return steps.withColumn("level", reached).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))


def word_count(column: str = "text") -> Column:
    """Number of words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.size(F.filter(F.split(column, r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 1, priority: str | None = None) -> DataFrame:
    """``doc_id``, ``row_key``, ``size``, ``source_size``, ``target`` and ``copies`` for every document.

    ``size`` counts words. Sources take ``weights`` in turn, by name, null last. ``copies`` (0 to 3) is how
    often the mix takes the document; a source's copies hold about ``target`` words. ``priority`` names a
    column of positive numbers that multiply the odds of a document; without one, texts of fewer than 200 words
    have lower odds the shorter they are, down to a tenth. The draw depends on ids,
    texts and ``seed`` alone, so it can be repeated. Documents without words are taken as often as is certain.
    """
    rows = documents.select(
        "doc_id", "source", F.xxhash64("doc_id", "text").alias("row_key"), word_count().alias("size"),
        (F.col(priority) if priority else F.lit(None)).cast("double").alias("given")) \
        .withColumn("priority", F.coalesce("given", F.least(F.greatest(F.col("size") / 200, F.lit(0.1)), F.lit(1.0)))).drop("given").checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    targets = source_targets(sizes.withColumn("weight", weight))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(times + 1e-12).cast("int")) \
        .withColumn("fraction", F.greatest(times - F.col("whole"), F.lit(0.0))).withColumnRenamed("source", "name")

    def chance(seed: int) -> Column:
        return (F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)

    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name") \
        .withColumn("odds", F.col("fraction") / (1 - F.col("fraction")) * F.col("priority")) \
        .withColumn("rank", F.when(F.col("fraction") > 0, chance(seed) / (1 - chance(seed)) / F.col("odds"))).withColumn("toss", chance(~seed))
    rows = _draw(rows)
    return rows.select("doc_id", "row_key", "size", "source_size", "target", (F.col("whole") + F.col("drawn").cast("int")).alias("copies"))


def _draw(rows: DataFrame) -> DataFrame:
    """Adds ``drawn``: documents whose words fill each source's fraction, until none that remains fits.

    Documents are drawn by size class, long ones first, each class in rank order up to its share of the target.
    What a class gives too much or too little, shorter documents make up for; if they have too few words for that, the
    class gives more. Sizes of a class differ by less than a factor of two, so behind the first document that does not fit
    at most one other can. One row per source and size class reaches the driver, never a document list.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("level", F.when((F.col("size") > 0) & F.col("rank").isNotNull(), -F.length(F.bin("size"))).otherwise(0))
    totals = running_totals(rows, ["source", "level", "rank", "row_key"], "size").checkpoint()
    open_rows = totals.where("level < 0")
    classes = open_rows.groupBy("source", "level").agg(
        F.min("before").alias("start"), F.sum("size").alias("words"), F.sum(F.col("size") * F.col("odds") / (1 + F.col("odds"))).alias("share"),
        F.max(F.col("fraction") * F.col("source_size")).alias("target")).collect()
    left, words, share, passed = {}, Counter(), Counter(), Counter()
    for c in classes:
        left[c.source] = c.target + 1e-6
        words[c.source] += c.words
        share[c.source] += c.share
    name = T.StructField("name", rows.schema["source"].dataType)

    def table(values: list[tuple], fields: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(values, T.StructType([name, *T.StructType.fromDDL(fields).fields])))

    same = F.col("source").eqNullSafe(F.col("name"))
    cuts, more = [], []
    for level in sorted({c.level for c in classes}):
        bounds = {}
        for c in (c for c in classes if c.level == level):
            passed[c.source] += c.share
            words[c.source] -= c.words
            later = c.target * (1 - passed[c.source] / share[c.source])
            bounds[c.source] = c.start, left[c.source], left[c.source] - later, left[c.source] - words[c.source]
        here = open_rows.where(F.col("level") == level)
        # A document that only partly belongs to the share is drawn with that part as its chance.
        taken = dict.fromkeys(bounds, 0) | dict(here.join(table([(s, *b) for s, b in bounds.items()], "start long, most double, aim double, least double"), same)
            .withColumn("at", F.col("before") - F.col("start"))
            .where("at + size <= most and (at + toss * size <= aim or at < least)").groupBy("source").agg(F.sum("size")).collect())
        short = []
        for source, (start, most, _, least) in bounds.items():
            cuts.append((source, level, start + taken[source]))
            left[source] -= taken[source]
            if taken[source] < least and left[source] >= 1:
                short.append((source, start + taken[source], left[source]))
        if short:
            fits = here.join(table(short, "cut long, room double"), same).where("before >= cut and size <= room")
            for source, position, size in fits.groupBy("source").agg(F.min("position"), F.min_by("size", "position")).collect():
                more.append(position)
                left[source] -= size
    drawn = totals.join(table(cuts, "at_level int, cut long").withColumnRenamed("name", "of"), F.col("source").eqNullSafe(F.col("of"))
                        & (F.col("level") == F.col("at_level")), "left") \
        .withColumn("drawn", F.coalesce(F.col("before") < F.col("cut"), F.lit(False)) | F.col("position").isin(more))
    # One document more, if that brings a source closer to its target.
    closer = drawn.where("level < 0 and not drawn").join(table(list(left.items()), "gap double"), same).where("size < 2 * gap")
    last = [r[1] for r in closer.groupBy("source").agg(F.min_by("position", F.struct(F.abs(F.col("gap") - F.col("size")), "position"))).collect()]
    return drawn.withColumn("drawn", F.col("drawn") | F.col("position").isin(last))


def mixed(documents: DataFrame) -> DataFrame:
    """``documents`` as :func:`mix_sources` takes them: each row as often as it has copies.

    Rows that share both id and text are interchangeable; together they appear as often as the mix takes them.
    """
    copies = mix_sources(documents).where("copies > 0").groupBy("row_key").agg(F.sum("copies").cast("int").alias("_copies")) \
        .withColumnRenamed("row_key", "_row_key")
    return documents.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(copies, "_row_key").dropDuplicates(["_row_key"]) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)
