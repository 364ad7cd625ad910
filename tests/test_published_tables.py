"""Jobs that publish into one store folder again and again, and the jobs that turn pages into ads."""

import pytest
from pyspark.sql import functions as F

from dealscan import jobs
from dealscan.plans import scan
from dealscan.sources.tables import Tables
from dealscan.storage import versioned


def test_published_month_is_skipped_and_lost_publish_recovered(spark, sf001, tmp_path, monkeypatch):
    store = str(tmp_path / "catalog")
    publish = versioned.publish
    monkeypatch.setattr(versioned, "publish", lambda *a, **k: (_ for _ in ()).throw(OSError("storage is gone")))
    with pytest.raises(OSError):
        jobs.catalog_refresh(spark, sf001, store)
    monkeypatch.setattr(versioned, "publish", publish)
    rows = jobs.catalog_refresh(spark, sf001, store).count()
    live = versioned.live_version(spark, f"{store}/live")
    assert rows and jobs.catalog_refresh(spark, sf001, store).count() == rows
    assert versioned.live_version(spark, f"{store}/live") == live


def test_second_publish_replaces_the_live_version(spark, sf001, tmp_path):
    store = str(tmp_path / "ads")
    jobs.stored_ads_compaction(spark, sf001, store)
    first = versioned.live_version(spark, store)
    jobs.stored_ads_compaction(spark, sf001, store)
    assert versioned.live_version(spark, store) != first
    with pytest.raises(FileNotFoundError):
        versioned.read_version(spark, store, first)


def test_leads_follow_their_limits(spark, sf001):
    near, far = (jobs.leads(spark, sf001, max_km=km) for km in (40, 90))
    assert near.count() < far.count()
    assert far.agg(F.max("car_km")).first()[0] > 40


def test_oversized_price_is_rejected_and_undated_ads_stay(spark, sf001):
    t = Tables(spark, sf001)
    # The price is made up for the test; it does not fit the money type.
    pages = t.ad_pages.withColumn("html", F.regexp_replace("html", r'"price": ?"?[0-9.]+"?', '"price": "99999999999"'))
    report = scan.profile_scan(t.search_pages, pages, t.price_payloads)
    assert report.where("preco is not null").count() == 0
    ads = scan.profile_scan(t.search_pages, t.ad_pages, t.price_payloads).collect()
    assert len(ads) == report.count() and {a.modelo for a in ads} != {"hb20"}
