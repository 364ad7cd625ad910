"""Running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscan.session import ensure_checkpoint_dir


def running_totals(frame: DataFrame, order: list[str], amount: str) -> DataFrame:
    """Adds ``position`` (from 0) and ``before``, the sum of ``amount`` over all earlier rows in ``order``.

    Rows are range-partitioned and sorted, so a value that many rows share is divided as long as later
    columns of ``order`` tell its rows apart. Only one row per partition reaches the driver.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    ordered = frame.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_part", F.spark_partition_id()).checkpoint()
    offsets, rows, total = {}, 0, 0
    for part, n, added in sorted(tuple(r) for r in ordered.groupBy("_part").agg(F.count("_part"), F.sum(amount)).collect()):
        offsets[part] = rows, total
        rows, total = rows + n, total + (added or 0)
    names = [*frame.columns, "position", "before"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if batch.num_rows:
                at = at or offsets[batch["_part"][0].as_py()]
                amounts = batch[amount].fill_null(0).to_numpy(zero_copy_only=False)
                sums = np.cumsum(amounts)
                yield pa.RecordBatch.from_arrays([
                    *batch.drop_columns(["_part"]).columns, pa.array(at[0] + np.arange(len(amounts))),
                    pa.array(at[1] + sums - amounts)], names)
                at = at[0] + len(amounts), at[1] + int(sums[-1])

    return ordered.mapInArrow(run, T.StructType([
        *frame.schema.fields, T.StructField("position", T.LongType()), T.StructField("before", T.LongType())]))
