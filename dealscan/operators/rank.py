"""Distributed ranking and latest-row-per-key operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def latest_rows(df: DataFrame, key="ad_id", newest: str = "run_ts", lowest: str = "src_ord") -> DataFrame:
    """One row per key value: the newest ``newest``, ties to the lowest ``lowest``.

    Nulls in the key form one group. The rank-1 filter becomes a
    ``WindowGroupLimit``, which Spark also runs before the shuffle, so a key
    holding many rows reaches the exchange as one row per map task.
    """
    keys = _cols(key)
    w = Window.partitionBy(*keys).orderBy(F.col(newest).desc_nulls_last(), F.col(lowest).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def exact_medians(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``key`` and the exact median of ``value`` per key as ``name``: the middle value, or the mean of the two middle ones.

    Equal values are counted before the shuffle to the keys, and running
    counts find the middle, so no task holds a key's values in memory.
    Null values do not count.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(key)
    upto = F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.withColumn("_upto", upto).withColumn("_all", F.sum("_n").over(group))
    low, high = (F.col("_all") + 1) / 2, F.col("_all") / 2 + 1

    def holds(place: Column) -> Column:
        return (F.col("_upto") - F.col("_n") < F.floor(place)) & (F.floor(place) <= F.col("_upto"))

    return placed.where(holds(low) | holds(high)).groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias(name))


def middle_values(counts: DataFrame, keys, value: str, count: str) -> DataFrame:
    """``keys``, the number ``n`` of values per key, and ``middle``: the values at places n // 2, n // 2 + 1 and n // 2 + 2.

    ``counts`` says how often a key has a value; it may do so in several rows. Places begin at 1, and a place that
    does not exist is null. These three settle the median, also after one value is added or removed.
    """
    keys = _cols(keys)
    group = Window.partitionBy(*keys)
    placed = counts.groupBy(*keys, value).agg(F.sum(count).alias("_n")) \
        .withColumn("_upto", F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .withColumn("n", F.sum("_n").over(group))
    places = [F.floor(F.col("n") / 2) + i for i in range(3)]
    return placed.groupBy(*keys, "n").agg(F.array(*(
        F.max(F.when((F.col("_upto") - F.col("_n") < p) & (p <= F.col("_upto")), F.col(value))) for p in places)).alias("middle"))


def global_rank(df: DataFrame, order_cols, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based row number over the whole frame in ``order_cols`` order, without a single-task window.

    Rows are range-partitioned and sorted, each row gets its position inside
    its partition, and a table of one count per partition supplies the
    offsets. The sorted frame is checkpointed so both passes see the same
    partitioning.
    """
    order = _cols(order_cols)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    # One row per partition, so the offsets table is bounded by the partition count.
    ranked = ordered.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return ranked.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop("_pid", "_mid", "_off")
