"""Lead dossiers against plain-Python answers."""

import re

import pyoracle
import pytest
from conftest import as_bag

from dealscan import jobs
from dealscan.storage import sinks


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_dossiers(spark, data_root, table):
    folder = str(data_root / table)
    captured, latest = {r["capture_id"]: r["captured_at"] for r in pyoracle.rows(folder, "ad_pages")}, {}
    for page in pyoracle.ad_details(folder):
        order = captured[page["capture_id"]], page["capture_id"]
        if page["description"] is not None and (page["url"] not in latest or order > latest[page["url"]][0]):
            latest[page["url"]] = order, page
    history = {r.ad_id: r for r in jobs.ad_price_history(spark, folder).collect()}
    sellers = {r.phone_digits: r.ads for r in jobs.ad_relisting_by_phone(spark, folder).collect()}
    found = jobs.lead_dossiers(spark, folder)
    expected = []
    for lead in jobs.leads(spark, folder).collect():
        page = latest.get(lead.ad_link, (None, {}))[1]
        seen = history[lead.ad_id]
        phone = lead.phone_number
        expected.append({**lead.asDict(), **{k: page.get(k) for k in ("seller", "description", "body_type", "doors")},
                         "first_price": seen.first_price, "changes": seen.changes, "days_listed": seen.days_listed,
                         "seller_ads": None if phone is None else sellers[re.sub(r"\D", "", phone)]})
    rows = found.collect()
    assert as_bag(rows, found.columns) == as_bag(expected, found.columns)
    assert [(r.price_diff, r.ad_id) for r in rows] == [(e["price_diff"], e["ad_id"]) for e in expected]


def test_text_snapshots_keep_text_but_for_empty_text(spark, tmp_path):
    # Made up for the test: what sellers type into descriptions.
    texts = ["two\nlines", "carriage\r\nreturn", "👍🏽 único dono", 'said "ok", twice', " blanks ", "", None, "back\\slash", "\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = sinks.snapshot_csv(rows, str(tmp_path), "2019-06-30")
    assert {r.id: r.text for r in sinks.read_csv(spark, path, rows.schema).collect()} == {i: t or None for i, t in enumerate(texts)}
