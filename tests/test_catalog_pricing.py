"""Catalog and pricing jobs against a plain-Python build of the same rules."""

import pyoracle
from conftest import as_bag

from dealscan import jobs
from dealscan.sources.tables import Tables

import pytest


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_catalog_refresh(spark, folder):
    cols = ["marca", "modelo_code", "modelo_nome", "ano", "potencia", "transm", "preco", "model_id", "year_code"]
    got = jobs.catalog_refresh(spark, folder).collect()
    assert as_bag(got, cols) == as_bag(pyoracle.catalog(folder), cols)


def test_first_price_and_bands(spark, folder):
    cat = pyoracle.catalog(folder)
    first = pyoracle.first_prices(cat)
    got = {tuple(r[c] for c in ["marca", "modelo_code", "modelo_nome", "ano", "potencia", "transm"]):
           (r.preco, r.model_id) for r in jobs.catalog_first_price(spark, folder).collect()}
    assert got == {k: (v["preco"], v["model_id"]) for k, v in first.items()}
    got_b = {tuple(r[c] for c in ["marca", "modelo_code", "ano", "potencia", "transm"]):
             (r.preco_min, r.preco_max, r.trims) for r in jobs.catalog_price_bands(spark, folder).collect()}
    assert got_b == pyoracle.bands(cat)


def test_model_codes_rank(spark, folder):
    firsts = {}
    for r in pyoracle.catalog(folder):
        k = (int(r["model_id"]), r["model_id"])
        if r["modelo_code"] not in firsts or k < firsts[r["modelo_code"]]:
            firsts[r["modelo_code"]] = k
    order = sorted(firsts, key=lambda c: (firsts[c], c))
    expected = {c: (firsts[c][1], i + 1) for i, c in enumerate(order)}
    got = {r.modelo_code: (r.first_model_id, r.rank) for r in jobs.catalog_model_codes(spark, folder).collect()}
    assert got == expected


def test_exact_and_band_prices(spark, folder):
    t = Tables(spark, folder)
    cat = pyoracle.catalog(folder)
    first, band = pyoracle.first_prices(cat), pyoracle.bands(cat)
    ads = t.ad_history.collect()
    names = pyoracle.best_names([r.car_model_name for r in ads], [r["modelo_nome"] for r in cat])
    exp_exact, exp_band = [], []
    for r in ads:
        code = pyoracle.price_code(r.car_model_code)
        year = None if r.car_year is None else str(r.car_year)
        best = names["" if r.car_model_name is None else r.car_model_name][0]
        # Equality joins: a missing key value matches nothing.
        key = (r.car_brand, code, best, year, r.car_power, r.car_transmission)
        hit = first.get(key) if None not in key else None
        exp_exact.append(dict(src_ord=r.src_ord, ad_id=r.ad_id, best_name=best,
                              fipe_price_exact=hit["preco"] if hit else None))
        bkey = (r.car_brand, code, year, r.car_power, r.car_transmission)
        b = band.get(bkey) if None not in bkey else None
        exp_band.append(dict(src_ord=r.src_ord, ad_id=r.ad_id, fipe_price_min=b[0] if b else None,
                             fipe_price_max=b[1] if b else None))
    cols = ["src_ord", "ad_id", "best_name", "fipe_price_exact"]
    assert as_bag(jobs.ad_exact_prices(spark, folder).collect(), cols) == as_bag(exp_exact, cols)
    bcols = ["src_ord", "ad_id", "fipe_price_min", "fipe_price_max"]
    assert as_bag(jobs.ad_price_bands(spark, folder).collect(), bcols) == as_bag(exp_band, bcols)


def test_trim_rules(spark, folder):
    names = {r["name"] for r in pyoracle.price_records(folder) if r["name"] is not None}
    got = {r.name: r.potencia for r in jobs.trim_engines(spark, folder).collect()}
    assert got == {n: pyoracle.engine(n) for n in names}
    got_t = {r.name: r.transm for r in jobs.trim_transmissions(spark, folder).collect()}
    assert got_t == {n: pyoracle.gearbox(n) for n in names}


def test_payload_prices(spark, folder):
    exp = [dict(url=r["url"], captured_at=r["captured_at"], preco_text=r["preco"], preco=pyoracle.money(r["preco"]))
           for r in pyoracle.price_records(folder) if r["reject_reason"] is None]
    cols = ["url", "captured_at", "preco_text", "preco"]
    assert as_bag(jobs.payload_prices(spark, folder).collect(), cols) == as_bag(exp, cols)


def test_month_drift_against_catalogs_by_capture_time(spark, folder):
    import datetime as dt
    keys = ("model_id", "year_code")
    before = {(r["model_id"], r["year_code"]): r["preco"]
              for r in pyoracle.catalog(folder, captured_before=dt.datetime(2019, 6, 1))}
    after = {(r["model_id"], r["year_code"]): r["preco"]
             for r in pyoracle.catalog(folder, captured_before=dt.datetime(2019, 7, 1))}
    got = {tuple(r[k] for k in keys): (r.preco_before, r.preco_after, r.status)
           for r in jobs.catalog_month_drift(spark, folder).collect()}
    exp = {k: (before.get(k), p, "new" if k not in before else "changed" if before[k] != p else "unchanged")
           for k, p in after.items()}
    assert got == exp
