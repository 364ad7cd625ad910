"""Resale estimates against a comparison of every lead with every sold ad, and middle values against sorted lists."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from dealscan import jobs
from dealscan.operators.rank import middle_values
from dealscan.plans import leads, resale
from dealscan.sources.tables import Tables


def by_all_pairs(tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ad_history AS SELECT * FROM read_parquet('{tables}')")
    con.execute(f"CREATE VIEW leads AS {leads.LEADS_SQL}")
    cursor = con.execute(resale.RESALE_ESTIMATES_SQL)
    return [c[0] for c in cursor.description], cursor.fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_estimates_equal_a_comparison_of_all_pairs(spark, data_root, folder):
    columns, want = by_all_pairs(f"{data_root}/{folder}/ad_history.parquet")
    got = jobs.lead_resale_estimates(spark, f"{data_root}/{folder}")
    assert got.columns == columns and [tuple(r) for r in got.collect()] == want and want


def test_estimates_of_few_kinds_of_car_with_sold_leads_and_unknown_values(spark, data_root, tmp_path):
    # Most leads of this table have many comparable ads and were sold themselves; some miss a column.
    ads = Tables(spark, f"{data_root}/sf0.01").ad_history
    crc = F.crc32("ad_id")
    same = ads.withColumn("car_brand", F.when(crc % 11 > 0, F.lit("FORD"))).withColumn("car_model_code", F.lit("KA")) \
        .withColumn("car_year", F.lit(2016)).withColumn("car_power", F.when(crc % 2 == 0, "1.0").otherwise("1.6")) \
        .withColumn("car_transmission", F.lit("MANUAL")).withColumn("fipe_price_exact", F.col("car_price"))
    same.write.parquet(f"{tmp_path}/ads")
    _, want = by_all_pairs(f"{tmp_path}/ads/*.parquet")
    got = [tuple(r) for r in resale.resale_estimates(spark.read.parquet(f"{tmp_path}/ads")).collect()]
    assert got == want
    assert {0} < {r[6] for r in want} and max(r[6] for r in want) > 5


def test_middle_values_equal_those_of_sorted_lists(spark):
    draw = random.Random(3)
    lists = {key: sorted(draw.choices(range(9), k=key)) for key in range(1, 12)}
    counts = spark.createDataFrame([(key, v, 1) for key, values in lists.items() for v in values], "key int, value int, times int")
    got = {r.key: (r.n, r.middle) for r in middle_values(counts, "key", "value", "times").collect()}
    assert got == {key: (key, [([None] + v + [None] * 2)[key // 2 + i] for i in range(3)]) for key, v in lists.items()}
