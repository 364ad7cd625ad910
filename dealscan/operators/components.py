"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan.session import ensure_checkpoint_dir

#: Links that one task handles. The number of tasks follows the links, not the partitions of the documents.
LINKS_PER_TASK = 250_000
LEAST_TASKS = 8


def _tasks(rows: int) -> int:
    return LEAST_TASKS + rows // LINKS_PER_TASK


def _smallest(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and those it is linked with."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _links_and_loose_ends(stars: DataFrame) -> tuple[int, int]:
    """How many links there are, and how many nodes keep them from being stars around smallest nodes.

    ``a`` is the larger end of each link, so links are stars once every ``a`` occurs once and never as ``b``.
    """
    ends = stars.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("upper")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("upper")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.upper").alias("uppers"), F.min("end.upper").alias("least"))
    links, loose = nodes.agg(F.sum("uppers"), F.count_if(F.expr("uppers > 1 or uppers = 1 and least = 0"))).first()
    return links or 0, loose


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node`` and ``label`` (smallest node of its component) for every node in ``links`` (a, b).

    Each round hangs the larger neighbours of every node on its smallest neighbour, then the smaller
    ones, until the links form stars. The number of links never grows, and the rounds needed grow with the
    logarithm of the longest chain. A node with very many links is safe: minima are aggregated before the
    shuffle, and joins on a frequent node can be split. Each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stars.checkpoint()
    for _ in range(most_rounds):
        count, loose = _links_and_loose_ends(stars)
        if not loose:
            break
        tasks = _tasks(count)
        stars = stars.coalesce(tasks)
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").coalesce(tasks)
        low = _smallest(large)
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = small.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct().coalesce(tasks).checkpoint()
    else:
        raise RuntimeError(f"links are not resolved after {most_rounds} rounds")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        stars.select("b", "b").distinct().toDF("node", "label"))


def merged_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, label) after ``links`` (a, b) joined some of their components.

    Only links between different components are followed, each component as one node, so a few late links
    cost little however many nodes there are. Nodes that are new in ``links`` are added.
    """
    for end in ("a", "b"):
        links = links.join(labels.toDF(end, "label"), end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    over = components(links)
    renamed = labels.join(over.toDF("label", "lowest"), "label", "left").select("node", F.coalesce("lowest", "label").alias("label"))
    merged = renamed.union(over.join(labels, "node", "left_anti")).checkpoint()
    return merged.coalesce(_tasks(merged.count()))
