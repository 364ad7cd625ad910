"""The target-driven scan, and the runs built on it, against plain-Python answers."""

import datetime as dt
import re
from decimal import Decimal

import pyoracle
import pytest
from conftest import as_bag
from test_scan_oracles import is_recent, latest_cards

from dealscan import jobs, schemas
from dealscan.plans import scan, target_scan
from dealscan.sources.tables import Tables
from dealscan.storage import versioned


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return str(data_root / request.param)


def whole_number(text):
    head = (text or "").split(".")[0].strip()
    return int(head) if re.fullmatch(r"[+-]?\d+", head) else None


def guide_prices(folder, ads):
    """Guide prices of ads (dicts of stored columns) from a catalog built in plain Python."""
    catalog = pyoracle.catalog(folder)
    first, bands = pyoracle.first_prices(catalog), pyoracle.bands(catalog)
    names = pyoracle.best_names({a["car_model_name"] for a in ads}, {c["modelo_nome"] for c in catalog})
    for a in ads:
        year = None if a["car_year"] is None else str(a["car_year"])
        keys = (year, a["car_power"], a["car_transmission"])
        model = (a["car_brand"], pyoracle.price_code(a["car_model_code"]))
        exact = first.get((*model, names[a["car_model_name"] or ""][0], *keys)) if year else None
        low, high, _ = bands.get((*model, *keys), (None, None, 0)) if year else (None, None, 0)
        yield exact["preco"] if exact else None, low, high


def expected_scan(folder, start=0, days=30):
    wanted = {}
    for t in pyoracle.rows(folder, "targets"):
        if t["pos"] >= start:
            code = t["model_code"].strip().lower()
            for c in {code, pyoracle.ALIAS.get(code, code)}:
                wanted[c] = min(wanted.get(c, t["pos"]), t["pos"])
    cards = {}
    for c in latest_cards(folder):
        if c["model_code"].lower() in wanted and is_recent(c, days):
            key, order = (c["model_code"].upper(), c["ad_id"]), (-c["posted_at"].timestamp(), c["url"], c["pos"])
            if key not in cards or order < cards[key][0]:
                cards[key] = order, c
    captured, latest = {r["capture_id"]: r["captured_at"] for r in pyoracle.rows(folder, "ad_pages")}, {}
    for page in pyoracle.ad_details(folder):
        order = captured[page["capture_id"]], page["capture_id"]
        if page["url"] not in latest or order > latest[page["url"]][0]:
            latest[page["url"]] = order, page
    ads = []
    for (model, ad_id), (_, c) in cards.items():
        page = latest.get(c["ad_link"], (None, None))[1]
        price = (page["price"] or "").replace(".", "") if page else ""
        if not page or page["reject_reason"] or not re.fullmatch(r"\d+", price) or len(price) > 10:
            continue
        name = page["engine_name"]
        ads.append(dict(
            target_pos=wanted[c["model_code"].lower()], car_brand=c["brand"].upper(), car_model_code=model, car_model_name=name,
            car_year=whole_number(page["model_date"]), car_km=whole_number(page["mileage"]), car_power=pyoracle.engine(name or ""),
            car_transmission=pyoracle.gearbox(name or ""), car_price=Decimal(price), phone_number=page["phone"], ad_date=c["posted_at"].date(),
            ad_id=ad_id, ad_link=c["ad_link"], fetch_datetime=c["captured_at"].date()))
    for ad, (exact, low, high) in zip(ads, guide_prices(folder, ads)):
        ad.update(fipe_price_exact=exact, fipe_price_min=low, fipe_price_max=high)
    return ads


COLUMNS = ["target_pos", *schemas.AD_COLUMNS]


@pytest.mark.parametrize("start", [0, 9])
def test_scan_equals_plain_python(spark, folder, start):
    found = jobs.target_scan(spark, folder, start)
    assert found.columns == COLUMNS
    assert as_bag(found.collect(), COLUMNS) == as_bag(expected_scan(folder, start), COLUMNS)


def test_stopped_scan_goes_on_without_repeats(spark, sf001, tmp_path, monkeypatch):
    t, store = Tables(spark, sf001), str(tmp_path / "scan")
    catalog = jobs._catalog(t)
    made, calls = scan.ads_from_cards, []

    def stops_at_third(*args, **kwargs):
        calls.append(args)
        if len(calls) == 3:
            raise OSError("stopped for the test")
        return made(*args, **kwargs)

    monkeypatch.setattr(scan, "ads_from_cards", stops_at_third)
    scanning = (t.targets, t.search_pages, t.ad_pages, catalog, store)
    with pytest.raises(OSError):
        target_scan.scan_targets(*scanning, start=20, together=2)
    assert len(target_scan._done(spark, store)) == 2
    target_scan.scan_targets(*scanning, start=20, together=2)
    models = [m for batch in target_scan._done(spark, store).values() for m in batch]
    assert len(models) == len(set(models)) and len(models) > 4
    before = len(calls)
    target_scan.scan_targets(*scanning, start=20)
    assert len(calls) == before
    whole = jobs.target_scan(spark, sf001, 20)
    resumed = target_scan.scanned_ads(spark, store, t.targets, 20)
    assert as_bag(resumed.collect(), COLUMNS) == as_bag(whole.collect(), COLUMNS)
    rejects = target_scan.scan_rejects(spark, store, t.targets, 20)
    assert rejects.where("reject_reason is null").count() == 0 < rejects.count()


def test_targets_without_a_search_are_reported(spark, folder):
    t = Tables(spark, folder)
    searched = {r["model_code"].lower() for r in pyoracle.rows(folder, "search_pages")}
    codes = {r["pos"]: r["model_code"].strip().lower() for r in pyoracle.rows(folder, "targets")}
    missing = {pos for pos, c in codes.items() if not {c, pyoracle.ALIAS.get(c, c)} & searched}
    assert {r.pos for r in target_scan.targets_without_search(t.targets, t.search_pages).collect()} == missing


def newest_rows(folder):
    out = {}
    for r in pyoracle.rows(folder, "ad_history"):
        order = (-r["run_ts"].timestamp(), r["src_ord"])
        if r["ad_id"] not in out or order < out[r["ad_id"]][0]:
            out[r["ad_id"]] = order, r
    return {k: v[1] for k, v in out.items()}


def test_whole_run_merges_prunes_and_repeats_itself(spark, folder, tmp_path):
    stored = newest_rows(folder)
    chosen = {}
    for ad in expected_scan(folder):
        order = ad["target_pos"], ad["car_model_code"]
        if ad["ad_id"] not in chosen or order < chosen[ad["ad_id"]][0]:
            chosen[ad["ad_id"]] = order, ad
    stored |= {k: v[1] for k, v in chosen.items()}
    active = {c["ad_id"] for c in latest_cards(folder)} - {None}
    wanted = {t["model_code"].strip().lower() for t in pyoracle.rows(folder, "targets")}
    wanted |= {pyoracle.ALIAS.get(c, c) for c in wanted}
    scanned = {c.upper() for c in wanted & {r["model_code"].lower() for r in pyoracle.rows(folder, "search_pages")}}
    expected = {k: r for k, r in stored.items() if r["car_model_code"] not in scanned or k in active}

    store = str(tmp_path / "run")
    first = [tuple(r) for r in jobs.scan_to_leads(spark, folder, store).collect()]
    ads = versioned.read_version(spark, f"{store}/stored_ads").collect()
    assert as_bag(ads, schemas.AD_COLUMNS) == as_bag(expected.values(), schemas.AD_COLUMNS)
    assert first == sorted(first, key=lambda r: (r[-1], r[13])) and {r[13] for r in first} <= set(expected)
    assert [tuple(r) for r in jobs.scan_to_leads(spark, folder, store).collect()] == first
    assert as_bag(versioned.read_version(spark, f"{store}/stored_ads").collect(), schemas.STORED_AD_COLUMNS) == as_bag(ads, schemas.STORED_AD_COLUMNS)


def test_repriced_ads_take_prices_from_the_published_catalog(spark, folder, tmp_path, monkeypatch):
    store, catalog = str(tmp_path / "ads"), str(tmp_path / "catalog")
    jobs.catalog_refresh(spark, folder, catalog)
    monkeypatch.setattr(jobs.cat, "build_catalog", None)
    found = jobs.stored_ads_reprice(spark, folder, store, catalog).collect()
    current = newest_rows(folder)

    def gap(price, exact, low):
        return None if price is None else price - (exact if exact is not None else low if low is not None else 0)

    expected = [dict(ad_id=ad["ad_id"], car_price=ad["car_price"], fipe_price_exact=exact, fipe_price_min=low, fipe_price_max=high,
                     old_price_diff=gap(ad["car_price"], ad["fipe_price_exact"], ad["fipe_price_min"]), price_diff=gap(ad["car_price"], exact, low))
                for ad, (exact, low, high) in zip(current.values(), guide_prices(folder, list(current.values())))]
    assert as_bag(found, list(expected[0])) == as_bag(expected, list(expected[0]))
    again = jobs.stored_ads_reprice(spark, folder, store, catalog).collect()
    assert {tuple(r)[:5] for r in again} == {tuple(r)[:5] for r in found}
    assert set(versioned.read_version(spark, store).columns) >= set(schemas.AD_COLUMNS)
