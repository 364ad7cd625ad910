"""Stored-table maintenance, versioned publishing, sinks, ranking and the catalog."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from conftest import as_bag
from pyspark.sql import functions as F

from dealscan import jobs, schemas
from dealscan.operators.rank import global_rank, latest_rows
from dealscan.plans import catalog as cat
from dealscan.plans import inventory, listings, pricing
from dealscan.sources.tables import Tables
from dealscan.storage import sinks, versioned


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_latest_rows_newest_run_then_lowest_order(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2019, 1, 1), 5, 1), ("a", dt.datetime(2019, 2, 1), 7, 2),
         ("a", dt.datetime(2019, 2, 1), 6, 3), (None, dt.datetime(2019, 1, 1), 1, 4),
         (None, dt.datetime(2019, 3, 1), 2, 5)],
        "ad_id string, run_ts timestamp_ntz, src_ord long, v int")
    got = {(r.ad_id, r.v) for r in latest_rows(df).collect()}
    assert got == {("a", 3), (None, 5)}
    again = latest_rows(latest_rows(df))
    assert {(r.ad_id, r.v) for r in again.collect()} == got


def test_global_rank_matches_sorted_order(spark):
    rows = [(i * 7919 % 1000, f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "n int, k string")
    got = [(r.n, r.k, r.rank) for r in global_rank(df, ["n", "k"], "rank", partitions=5).orderBy("rank").collect()]
    expected = [(n, k, i + 1) for i, (n, k) in enumerate(sorted(rows))]
    assert got == expected


def test_compaction_is_idempotent_and_partitions_rows(spark, odd):
    t = Tables(spark, odd)
    once = inventory.compact(t.ad_history, t.search_pages)
    twice = inventory.compact(once, t.search_pages)
    cols = schemas.STORED_AD_COLUMNS
    assert as_bag(once.collect(), cols) == as_bag(twice.collect(), cols)
    ids = [r.ad_id for r in once.collect()]
    assert len(ids) == len(set(ids))
    pages = t.search_pages
    active, models = listings.active_ad_ids(pages), listings.scanned_models(pages)
    scanned = t.ad_history.join(models, "car_model_code", "left_semi")
    stale = inventory.stale_ads(t.ad_history, active, models).join(models, "car_model_code", "left_semi")
    kept = inventory.prune_inactive(t.ad_history, active, models).join(models, "car_model_code", "left_semi")
    assert stale.count() + kept.count() == scanned.count()
    assert stale.select("src_ord").intersect(kept.select("src_ord")).count() == 0


def test_model_outside_the_scan_is_kept(spark):
    stored = spark.createDataFrame(
        [("1", "GOL"), ("2", "GOL"), ("3", "UNO"), (None, "GOL")], "ad_id string, car_model_code string")
    active = spark.createDataFrame([("1",)], "ad_id string")
    models = spark.createDataFrame([("GOL",)], "car_model_code string")
    kept = {r.ad_id for r in inventory.prune_inactive(stored, active, models).collect()}
    stale = {r.ad_id for r in inventory.stale_ads(stored, active, models).collect()}
    assert kept == {"1", "3"} and stale == {"2", None}


def test_upsert_twice_changes_nothing(spark, odd):
    stored = Tables(spark, odd).ad_history
    base = inventory.ad_latest(stored.where(F.col("fetch_datetime") < F.lit(dt.date(2019, 6, 1))))
    batch = stored.where(F.col("fetch_datetime") >= F.lit(dt.date(2019, 6, 1)))
    once = inventory.upsert(base, batch)
    twice = inventory.upsert(once, batch)
    whole = inventory.ad_latest(stored)
    cols = schemas.STORED_AD_COLUMNS
    assert as_bag(once.collect(), cols) == as_bag(twice.collect(), cols) == as_bag(whole.collect(), cols)


def test_validation_rule_order(spark):
    rows = [(None, 2016, 10, dt.date(2019, 1, 1), dt.date(2019, 1, 2), "x-1", "1"),
            (Decimal("10"), None, None, dt.date(2019, 1, 1), dt.date(2019, 1, 2), "x-2", "2"),
            (Decimal("10"), 2016, 10, dt.date(2019, 1, 3), dt.date(2019, 1, 2), "x-3", "3"),
            (Decimal("10"), 2016, 10, dt.date(2019, 1, 1), dt.date(2019, 1, 2), "x-9", "4"),
            (Decimal("10"), 2016, 10, dt.date(2019, 1, 1), dt.date(2019, 1, 2), "x-5", "5")]
    df = spark.createDataFrame(rows, "car_price decimal(12,2), car_year int, car_km int, ad_date date, "
                                     "fetch_datetime date, ad_link string, ad_id string")
    got = [r.reject_reason for r in inventory.validate(df).orderBy("ad_id").collect()]
    assert got == ["no price", "no year", "future date", "link mismatch", None]


def test_price_gap_branches(spark):
    df = spark.createDataFrame([(Decimal(30000), Decimal(32000), None), (Decimal(30000), None, Decimal(31000)),
                                (Decimal(30000), None, None), (None, Decimal(1), Decimal(1))],
                               "car_price decimal(12,2), fipe_price_exact decimal(12,2), fipe_price_min decimal(12,2)")
    got = [(r.price_diff, r.priced_by) for r in pricing.price_gap(df).collect()]
    assert got == [(Decimal(-2000), "exact"), (Decimal(-1000), "band"), (Decimal(30000), "none"), (None, "exact")]


def test_publish_switches_only_after_a_complete_write(spark):
    base = fresh() + "/table"
    first = spark.createDataFrame([(1,), (2,)], "x int")
    v1 = versioned.publish(spark, first, base)
    assert sorted(r.x for r in versioned.read_version(spark, base).collect()) == [1, 2]
    # A write that fails in one of its tasks.
    bad = spark.range(3).select(
        F.when(F.col("id") == 2, F.raise_error(F.lit("task failure"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        versioned.publish(spark, bad, base)
    assert versioned.live_version(spark, base) == v1
    assert sorted(r.x for r in versioned.read_version(spark, base).collect()) == [1, 2]
    v3 = versioned.publish(spark, spark.createDataFrame([(9,)], "x int"), base, keep_old=True)
    rows = {r.version: (r.rows, r.is_live) for r in versioned.versions(spark, base).collect()}
    assert rows == {v1: (2, False), v3: (1, True)}
    v4 = versioned.publish(spark, spark.createDataFrame([(5,)], "x int"), base, keep_old=False)
    rows = {r.version: (r.rows, r.is_live) for r in versioned.versions(spark, base).collect()}
    assert rows == {v1: (2, False), v4: (1, True)}
    with pytest.raises(FileNotFoundError):
        versioned.read_version(spark, base, v3)


def test_month_is_built_once(spark):
    base = fresh() + "/catalog"
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,), (2,)], "x int")
    assert sinks.month_once(spark, base, "2019-06", build) is True
    assert sinks.month_once(spark, base, "2019-06", build) is False
    assert len(calls) == 1 and sinks.read_month(spark, base, "2019-06").count() == 2
    assert sinks.built_months(spark, base) == ["2019-06"]


def test_csv_export_round_trip(spark, odd):
    stored = Tables(spark, odd).ad_history
    # Made-up values that stress the CSV format: quotes, commas, a newline and trailing blanks.
    tricky = spark.createDataFrame([('A "B", C\nD  ',)], "car_model_name string")
    one = stored.limit(1).drop("car_model_name").crossJoin(tricky).select(*stored.columns)
    data = stored.unionByName(one)
    path = sinks.export_ads(data, fresh() + "/export")
    back = sinks.read_csv(spark, path, schemas.ADS)
    cols = schemas.AD_COLUMNS

    def empty_as_null(rows):
        return [{c: (None if r[c] == "" else r[c]) for c in cols} for r in rows]
    assert as_bag(empty_as_null(back.collect()), cols) == as_bag(empty_as_null(data.select(*cols).collect()), cols)


def test_partitioned_write_counts_sum_to_input(spark, odd):
    stored = Tables(spark, odd).ad_history
    path = sinks.write_partitioned_ads(stored, fresh() + "/by_run")
    back = sinks.read_partitioned_ads(spark, path)
    assert back.count() == stored.count()
    assert set(back.columns) >= set(schemas.AD_COLUMNS)
    folders = back.groupBy("brand", "model", "run_day").count().count()
    keys = stored.select("car_brand", "car_model_code", "fetch_datetime").distinct().count()
    assert folders == keys


def test_catalog_rules(spark, odd):
    t = Tables(spark, odd)
    catalog, rejects = cat.build_catalog(t.seed, t.price_payloads)
    rows = catalog.collect()
    keys = [(r.model_id, r.year_code) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r.marca is not None and r.modelo_nome == r.modelo_nome.upper() for r in rows)
    assert all(r.year_code >= "2009" for r in rows)
    assert all(r.ano != "32000" for r in rows)
    manifest = jobs.price_request_manifest(spark, odd)
    known = manifest.where(F.col("brand_id").isin(list(__import__("dealscan.functions.lookups",
                                                                    fromlist=["x"]).BRAND_BY_ID)))
    assert catalog.count() + rejects.where(F.col("reject_reason") != "unknown brand").count() == known.count()


def test_price_bands_are_numeric(spark):
    rows = [("F", "GOL", "2016", "1.0", "MEC", Decimal("99000")), ("F", "GOL", "2016", "1.0", "MEC", Decimal("100000")),
            ("F", "GOL", "2016", "1.0", "MEC", None)]
    df = spark.createDataFrame(rows, "marca string, modelo_code string, ano string, potencia string, transm string, "
                                     "preco decimal(12,2)")
    r = cat.price_bands(df).collect()[0]
    assert (r.preco_min, r.preco_max, r.trims) == (Decimal("99000"), Decimal("100000"), 3)
    t = cat.price_bands(df, text_order=True).collect()[0]
    assert t.preco_min == Decimal("100000")
