"""Versioned Parquet tables that switch readers atomically.

Layout under a table folder ``base``::

    base/version=<label>/...   one complete Parquet write per version
    base/_live/<seq>.json      pointer files; the highest sequence number is current

A new version is written completely (Spark commits ``_SUCCESS`` last) before
a new pointer file is created, and a pointer file is created in one call
that fails if the name is taken. Readers therefore see either the old or the
new version, never a partial one, and a failed write leaves the live version
unchanged. Versions given up with ``keep_old=False`` are listed as dropped
in the pointer and are no longer readable by name; their files are left for
a retention job, as this library removes nothing it did not make in the same
run. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscan.storage import files


def _pointer_dir(base: str) -> str:
    return base.rstrip("/") + "/_live"


def _version_dir(base: str, label: str) -> str:
    return f"{base.rstrip('/')}/version={label}"


def current_pointer(spark: SparkSession, base: str) -> dict | None:
    names = [n for n in files.list_names(spark, _pointer_dir(base)) if n.endswith(".json")]
    if not names:
        return None
    state = json.loads(files.read_text(spark, f"{_pointer_dir(base)}/{names[-1]}"))
    state["seq"] = int(names[-1].split(".")[0])
    return state


def live_version(spark: SparkSession, base: str) -> str | None:
    state = current_pointer(spark, base)
    return state["live"] if state else None


def readable_versions(spark: SparkSession, base: str) -> list[str]:
    """Labels of the versions that can be read, the live one first."""
    state = current_pointer(spark, base)
    return [state["live"], *reversed(state.get("kept", []))] if state else []


def publish(spark: SparkSession, df: DataFrame, base: str, label: str | None = None,
            keep_old: bool = False) -> str:
    """Write ``df`` as a new version and make it the live one; returns its label."""
    state = current_pointer(spark, base) or {"seq": 0, "live": None, "kept": [], "dropped": []}
    seq = state["seq"] + 1
    # A fresh suffix keeps a new attempt clear of any folder an earlier failed write left.
    label = label or f"v{seq:06d}-{uuid.uuid4().hex[:8]}"
    target = _version_dir(base, label)
    if files.exists(spark, target):
        if not files.is_complete(spark, target):
            raise RuntimeError(f"version {label} exists but is incomplete")
    else:
        df.write.mode("errorifexists").parquet(target)
    kept = [v for v in state.get("kept", []) if v != label]
    dropped = list(state.get("dropped", []))
    old = state.get("live")
    if old and old != label:
        (kept if keep_old else dropped).append(old)
    new_state = {"live": label, "kept": kept, "dropped": dropped}
    files.write_text(spark, f"{_pointer_dir(base)}/{seq:012d}.json", json.dumps(new_state))
    return label


def read_version(spark: SparkSession, base: str, label: str | None = None) -> DataFrame:
    """The live version, or a named one that is still kept."""
    state = current_pointer(spark, base)
    if state is None:
        raise FileNotFoundError(f"no published version under {base}")
    label = label or state["live"]
    if label != state["live"] and label not in state.get("kept", []):
        raise FileNotFoundError(f"version {label} of {base} is not readable")
    return spark.read.parquet(_version_dir(base, label))


def versions(spark: SparkSession, base: str) -> DataFrame:
    """One row per readable version: label, row count and whether it is live."""
    state = current_pointer(spark, base)
    readable = [state["live"]] + list(state.get("kept", [])) if state else []
    frames = [read_version(spark, base, v).select(F.lit(v).alias("version")) for v in readable]
    if not frames:
        return spark.createDataFrame([], "version string, rows bigint, is_live boolean")
    allv = frames[0]
    for f in frames[1:]:
        allv = allv.unionByName(f)
    return allv.groupBy("version").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("is_live", F.col("version") == F.lit(state["live"]))
