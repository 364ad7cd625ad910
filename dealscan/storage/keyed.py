"""Tables of one row per key, where an update rewrites only the parts it touches.

Rows are dealt to a fixed number of parts by a hash of their key. A merge reads the parts that a batch has keys of, and
writes those parts anew. A manifest, created last and in one call, names the folder that holds each part, so readers see all of
a merge or nothing of it::

    base/batch=<id>/part=<n>/...    parts written by one merge
    base/_live/<seq>.json           the folder of every part; the highest number is current

Folders that no manifest names any more are left for a retention job. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscan.storage import files

PARTS = 64


def _manifest(spark: SparkSession, base: str) -> tuple[int, dict[str, str]]:
    """Number and content of the current manifest; 0 and no parts for a new table."""
    names = [n for n in files.list_names(spark, f"{base}/_live") if n.endswith(".json")]
    if not names:
        return 0, {}
    return int(names[-1].split(".")[0]), json.loads(files.read_text(spark, f"{base}/_live/{names[-1]}"))


def _read_parts(spark: SparkSession, base: str, folders: dict[str, str], schema) -> DataFrame:
    paths = [f"{base}/{batch}/part={part}" for part, batch in folders.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, base: str, schema) -> DataFrame:
    """All rows of the table; a table never written to is empty."""
    folders = _manifest(spark, base)[1]
    folders.pop("parts", None)
    return _read_parts(spark, base, folders, schema)


def merge_keyed(batch: DataFrame, base: str, key: str, choose: Callable[[DataFrame], DataFrame], parts: int = PARTS) -> int:
    """Merge ``batch`` into the table; returns how many parts were written.

    ``choose`` keeps one row per key. If its choice doesn't depend on the order
    of rows, neither does the table on the order of merges, and merging a
    batch twice changes nothing. The number of parts is fixed by the first merge.
    """
    spark = batch.sparkSession
    number, folders = _manifest(spark, base)
    parts = folders.pop("parts", parts)
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    new = choose(batch).checkpoint()
    # One number per part at most.
    touched = [str(r[0]) for r in new.select(part).distinct().collect()]
    if not touched:
        return 0
    old = _read_parts(spark, base, {p: f for p, f in folders.items() if p in touched}, new.schema)
    name = f"batch={uuid.uuid4().hex}"
    choose(old.unionByName(new)).withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{base}/{name}")
    files.write_text(spark, f"{base}/_live/{number + 1:012d}.json", json.dumps({**folders, **dict.fromkeys(touched, name), "parts": parts}))
    return len(touched)
