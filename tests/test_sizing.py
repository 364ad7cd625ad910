"""The size check in front of broadcast joins."""

from dealscan.operators import sizing


def hinted(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_measured_size_counts_rows_and_value_bytes(spark):
    df = spark.createDataFrame([("abc", 1), ("", 2), (None, 3), ("é", 4)], "s string, n int")
    n, b = sizing.measured_size(df)
    # strings: 3 + 0 + 0 + 2 bytes, plus the fixed width per value of both columns
    assert n == 4 and b == 5 + 8 * sizing._FIXED_WIDTH


def test_all_rows_are_counted_without_gathering_them(spark):
    n, b = sizing.measured_size(spark.range(1000))
    assert (n, b) == (1000, 1000 * sizing._FIXED_WIDTH)


def test_broadcast_only_within_both_bounds(spark):
    df = spark.createDataFrame([("x" * 100,)] * 20, "s string")
    assert hinted(sizing.broadcast_if_small(df))
    assert not hinted(sizing.broadcast_if_small(df, max_rows=5))
    assert not hinted(sizing.broadcast_if_small(df, max_bytes=1000))
    assert sizing.is_small(df.limit(0))
