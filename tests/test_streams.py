"""Incremental jobs: any landing order, restarts and reruns give what one batch over all rows gives."""

import datetime as dt

import pyoracle
import pytest
from pyspark.sql import functions as F

from dealscan import jobs, schemas
from dealscan.functions import lookups
from dealscan.operators.rank import latest_rows
from dealscan.sources.tables import Tables
from dealscan.storage import files, keyed, sinks
from dealscan.streaming import ingest


def landed(frame, folder, name):
    frame.write.parquet(f"{folder}/{name}")


def expected_alerts(folder):
    best = {}
    for r in pyoracle.rows(folder, "ad_history"):
        if r["car_price"] is None or r["car_km"] is None or r["car_year"] is None or r["car_model_code"] not in lookups.LEAD_MODELS:
            continue
        guide = r["fipe_price_exact"] if r["fipe_price_exact"] is not None else r["fipe_price_min"] or 0
        r["price_diff"], order = r["car_price"] - guide, (r["run_ts"], r["src_ord"])
        if 0 < r["car_km"] < 40 and r["car_year"] >= 2015 and -6000 < r["price_diff"] < 1000 and (r["ad_id"] not in best or order < best[r["ad_id"]][0]):
            best[r["ad_id"]] = order, r
    return [r for _, r in best.values()]


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_alerts_do_not_depend_on_landing_order(spark, data_root, tmp_path, table):
    folder = str(data_root / table)
    stored = Tables(spark, folder).ad_history
    expected = None
    for seed in (1, 2):
        base = str(tmp_path / f"s{seed}")
        for wave, part in enumerate(stored.randomSplit([1.0, 1.0, 1.0], seed)):
            landed(part, f"{base}/landing", f"w{wave}")
            found = ingest.lead_alerts(spark, f"{base}/landing/*", f"{base}/table", f"{base}/checkpoint")
        landed(stored.limit(50), f"{base}/landing", "again")
        found = ingest.lead_alerts(spark, f"{base}/landing/*", f"{base}/table", f"{base}/checkpoint")
        expected = expected or {tuple(r[c] for c in found.columns) for r in expected_alerts(folder)}
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(expected) and set(rows) == expected


def test_failed_batch_is_repeated_without_harm(spark, sf001, tmp_path, monkeypatch):
    run = (f"{tmp_path}/landing/*", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    landed(Tables(spark, sf001).ad_history, f"{tmp_path}/landing", "all")
    write = files.write_text
    monkeypatch.setattr(files, "write_text", lambda *a: (_ for _ in ()).throw(OSError("storage is gone")))
    with pytest.raises(Exception, match="storage is gone"):
        ingest.lead_alerts(spark, *run)
    monkeypatch.setattr(files, "write_text", write)
    assert ingest.lead_alerts(spark, *run).count() == len(expected_alerts(sf001))


def test_merge_writes_only_the_parts_it_touches(spark, tmp_path):
    def newest(rows):
        return latest_rows(rows, "k", newest="v", lowest="v")

    base = str(tmp_path / "table")
    rows = spark.range(500).selectExpr("id % 250 AS k", "id AS v")
    assert keyed.merge_keyed(rows, base, "k", newest, parts=16) == 16
    assert keyed.merge_keyed(rows.where("k = 7").selectExpr("k", "v + 1000 AS v"), base, "k", newest) == 1
    assert keyed.merge_keyed(rows.limit(0), base, "k", newest) == 0
    found = {r.k: r.v for r in keyed.read_keyed(spark, base, rows.schema).collect()}
    assert found == {k: 1257 if k == 7 else k + 250 for k in range(250)}
    assert keyed.read_keyed(spark, str(tmp_path / "new"), rows.schema).count() == 0


def test_payloads_and_ids_follow_the_latest_capture(spark, odd, tmp_path):
    t = Tables(spark, odd)
    for wave, late in enumerate([True, False]):
        for name, table in (("payloads", t.price_payloads), ("pages", t.search_pages)):
            landed(table.where((F.col("captured_at") >= F.lit(dt.datetime(2019, 5, 1))) == late), f"{tmp_path}/{name}", f"w{wave}")
        prices = ingest.latest_payloads(spark, f"{tmp_path}/payloads/*", f"{tmp_path}/prices", f"{tmp_path}/c1", schemas.PRICE_PAYLOADS)
        pages = ingest.latest_page_ids(spark, f"{tmp_path}/pages/*", f"{tmp_path}/ids", f"{tmp_path}/c2", schemas.SEARCH_PAGES)
    expected = {(u, r["captured_at"], r["name"], r["preco"]) for u, r in pyoracle.latest_usable(odd).items()}
    assert {tuple(r) for r in prices.select("url", "captured_at", "name", "preco_text").collect()} == expected
    ids = ingest.active_ids_from_state(pages).collect()
    assert {tuple(r) for r in ids} == {tuple(r) for r in jobs.active_ad_ids(spark, odd).collect()}


HEADER = ",".join(schemas.AD_COLUMNS)


def test_ad_files_are_loaded_once_and_broken_records_set_aside(spark, tmp_path):
    # Made up for the test: quotes, line breaks and blanks inside values, a price that is text, a record cut short.
    good = '{b},GOL,"GOL ""1.0"", 4P\n second line", 2015,30,1.0,MEC,30000.00,,,31000.50,,2019-06-01,{i},x-{i},2019-06-02'.replace(" 2015", "2015")
    bad = ["FIAT,UNO,a,2015,30,1.0,MEC,a combinar,,,,,2019-06-01,7,x-7,2019-06-02", "FIAT,UNO,a,2015,30"]
    landing, run = tmp_path / "landing", (f"{tmp_path}/table", f"{tmp_path}/checkpoint", f"{tmp_path}/archive")
    landing.mkdir()
    (landing / "a.csv").write_text("\n".join([HEADER, good.format(b=" FORD ", i=1), *bad, good.format(b="FORD", i=2)]) + "\n")
    assert ingest.ad_files(spark, str(landing), *run).count() == 2
    (landing / "b.csv").write_text("\n".join([HEADER, good.format(b="FORD", i=3), good.format(b="FORD", i=3)]))
    for _ in range(2):
        rows = ingest.ad_files(spark, str(landing), *run).orderBy("ad_id").collect()
    assert [r.ad_id for r in rows] == ["1", "2", "3", "3"]
    assert rows[0].car_brand == " FORD " and rows[0].car_model_name == 'GOL "1.0", 4P\n second line'
    assert rows[0].fipe_price_exact is None and rows[0].phone_number is None and rows[0].ad_date == dt.date(2019, 6, 1)
    broken = ingest.broken_records(spark, run[0]).collect()
    assert sorted(r.record for r in broken) == sorted(bad) and {r.file.rsplit("/", 1)[1] for r in broken} == {"a.csv"}
    archived = {p.name for p in (tmp_path / "archive").rglob("*.csv")}
    assert "a.csv" in archived and not (landing / "a.csv").exists()


def test_landed_rows_are_appended_once_and_archived(spark, sf001, tmp_path):
    stored = Tables(spark, sf001).ad_history
    run = (f"{tmp_path}/landing/*", f"{tmp_path}/table", f"{tmp_path}/checkpoint", schemas.STORED_ADS)
    for wave, part in enumerate(stored.randomSplit([1.0, 1.0], 5)):
        landed(part, f"{tmp_path}/landing", f"w{wave}")
        ingest.ingest_once(spark, *run, archive_dir=f"{tmp_path}/archive")
    found = ingest.ingest_once(spark, *run, archive_dir=f"{tmp_path}/archive")
    assert found.count() == stored.count() and found.exceptAll(stored).count() == 0
    assert list((tmp_path / "archive").rglob("*.parquet"))


def test_text_reading_leaves_values_as_written(spark, tmp_path):
    path = sinks.write_csv(spark.createDataFrame([("1.0", "ZERO KM"), ("007", None)], "a string, b string"), str(tmp_path / "x"))
    assert {tuple(r) for r in sinks.read_csv_strings(spark, path, ["a", "b"]).collect()} == {("1.0", "ZERO KM"), ("007", None)}
