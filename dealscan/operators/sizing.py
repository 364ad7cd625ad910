"""Size checks in front of broadcast joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_ROWS = 2_000_000
DEFAULT_MAX_BYTES = 256 * 1024 * 1024

# Bytes counted per value of a fixed-width column (its widest Spark type); strings, binaries and
# nested values count their actual length instead.
_FIXED_WIDTH = 16


def _value_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, (T.StringType, T.BinaryType)):
        width = F.octet_length(c)
    elif isinstance(dt, (T.StructType, T.ArrayType, T.MapType)):
        width = F.octet_length(F.to_json(c))
    else:
        return F.lit(_FIXED_WIDTH)
    return F.coalesce(width, F.lit(0)) + F.lit(_FIXED_WIDTH)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and data bytes of ``df``, by one aggregate that every task begins on its own rows."""
    widths = [_value_bytes(f) for f in df.schema.fields] or [F.lit(0)]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(sum(widths[1:], widths[0])), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, max_bytes: int = DEFAULT_MAX_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` of data."""
    n, b = measured_size(df)
    return n <= max_rows and b <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS,
                       max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to hold at most ``max_rows`` rows and ``max_bytes``.

    Beyond either bound the frame is returned as is and Spark plans a
    shuffle join, which AQE may still turn into a broadcast once it has
    measured the real size.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df
