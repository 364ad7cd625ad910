"""Extraction from pages and payloads, checked against standard-library parsing and hand cases."""

import datetime as dt

import pyoracle
from conftest import as_bag

from dealscan import jobs
from dealscan.sources import pages as P

CAP = dt.datetime(2019, 6, 15, 12, 0)


def test_price_records_match_json_parsing(spark, odd):
    cols = ["url", "captured_at", "brand_id", "model_id", "year_code", "name", "veiculo", "key",
            "referencia", "ano_modelo", "preco", "reject_reason"]
    assert as_bag(jobs.price_records(spark, odd).collect(), cols) == as_bag(pyoracle.price_records(odd), cols)


def test_seed_rows_match_literal_parsing(spark, odd):
    cols = ["model_code", "brand_id", "model_id", "year_codes"]
    assert as_bag(jobs.seed_rows(spark, odd).collect(), cols) == as_bag(pyoracle.seed_rows(odd), cols)


def test_directory_records_match_json_parsing(spark, odd):
    cols = ["brand_id", "fipe_marca", "name", "marca", "key", "id", "fipe_name"]
    got = as_bag(jobs.directory_records(spark, odd).collect(), cols)
    assert got == as_bag(pyoracle.directory_records(odd), cols)


def test_search_cards_match_html_parser(spark, odd):
    cols = ["url", "captured_at", "brand", "model_code", "page", "pos", "ad_link", "ad_id", "posted_at",
            "reject_reason"]
    assert as_bag(jobs.search_cards(spark, odd).collect(), cols) == as_bag(pyoracle.search_cards(odd), cols)


def test_ad_offers_and_fields_match_html_parser(spark, odd):
    expected = pyoracle.ad_details(odd)
    cols = ["capture_id", "url", "seller", "price", "brand", "model_date", "mileage", "transmission",
            "description", "body_type", "doors", "engine_name", "reject_reason"]
    assert as_bag(jobs.ad_offers(spark, odd).collect(), cols) == as_bag(expected, cols)
    fcols = ["capture_id", "phone", "posting_line"]
    assert as_bag(jobs.ad_page_fields(spark, odd).collect(), fcols) == as_bag(expected, fcols)


def test_rendered_search_page(spark):
    html = ("<div><span class=\"qtd\">(9.000)</span><span class='qtd'>(7.766)</span>"
            "<span class=\"qtd x\">(1.234)</span></div>"
            "<a class=\"ad-sponsored\" href=\"https://ads.example.com/promo\">x</a>"
            "<a href='https://ads.example.com/gol-1&amp;2-600000007' class='ad-list-link  highlight'\n id='600000007'>"
            "<p class=\"text mb5px\">Ontem</p><p class=\"text mb5px\">09:05</p></a>"
            "<a class=\"ad-list-link\" id=\"600000008\" href=\"https://ads.example.com/gol-600000008\">"
            "<p class=\"text mb5px\">29 Fev</p><p class=\"text mb5px\">09:05</p></a>")
    pages = spark.createDataFrame([("VW-VOLKSWAGEN", "gol", 1, "u1", html, CAP)],
                                  "brand string, model_code string, page int, url string, html string, "
                                  "captured_at timestamp_ntz")
    cards = P.search_cards(pages).orderBy("pos").collect()
    assert [(c.pos, c.ad_link, c.ad_id, c.posted_at, c.reject_reason) for c in cards] == [
        (0, "https://ads.example.com/gol-1&2-600000007", "600000007", dt.datetime(2019, 6, 14, 9, 5), None),
        (1, "https://ads.example.com/gol-600000008", "600000008", None, "bad date"),
    ]
    counts = P.result_counts(pages).collect()[0]
    assert (counts.total, counts.pages) == (1234, 25)


def test_result_pages_rule(spark):
    df = spark.createDataFrame([(0,), (49,), (50,), (1234,), (None,)], "t int")
    assert [r[0] for r in df.select(P.pages_for_total(df.t)).collect()] == [1, 1, 2, 25, None]


def test_missing_count_is_rejected(spark):
    html = '<span class="qtd">(1)</span><span class="qtd">(2)</span>'
    pages = spark.createDataFrame([("B", "m", 1, "u", html, CAP)],
                                  "brand string, model_code string, page int, url string, html string, "
                                  "captured_at timestamp_ntz")
    r = P.result_counts(pages).collect()[0]
    assert (r.total, r.reject_reason) == (None, "missing count")


def test_rendered_ad_pages(spark):
    # Made-up pages for the test: a valid offer holding JSON literals, a page without a script,
    # a truncated script and a breadcrumb script placed before the offer.
    offer = ('<script type="application/ld+json">{"name": "Seller 7", "isNew": true, "sold": null, '
             '"makesOffer": {"priceSpecification": {"price": "31000"}, "itemOffered": '
             '{"modelDate": "2016", "mileageFromOdometer": "35.000", "vehicleEngine": {"name": "GOL 1.6 MEC."}}}}'
             '</script>')
    date = '<div class="ad-date">\n <span></span><p>Inserido em: 14 Junho às 09:05</p></div>'
    phone = '<span class="sc-clNaTc jtvzGs">(00) 00000-0007</span>'
    rows = [
        (1, "u-1", date + phone + offer, CAP),
        (2, "u-2", date, CAP),
        (3, "u-3", '<script type="application/ld+json">{"name": "x", ', CAP),
        (4, "u-4", '<script type="application/ld+json">{"@type": "BreadcrumbList"}</script>' + offer, CAP),
    ]
    pages = spark.createDataFrame(rows, "capture_id bigint, url string, html string, captured_at timestamp_ntz")
    got = {r.capture_id: r for r in P.ad_page_details(pages).collect()}
    assert (got[1].seller, got[1].price, got[1].mileage, got[1].engine_name) == ("Seller 7", "31000", "35.000",
                                                                                 "GOL 1.6 MEC.")
    assert got[1].reject_reason is None and got[1].phone == "(00) 00000-0007"
    assert got[1].posted_at == dt.datetime(2019, 6, 14, 9, 5)
    assert got[2].reject_reason == "no offer" and got[2].phone is None
    assert got[3].reject_reason == "no offer"
    assert got[4].reject_reason is None and got[4].price is None


def test_page_rejects_partition_pages(spark, odd):
    rejects = jobs.ad_page_rejects(spark, odd)
    n_pages = spark.read.parquet(f"{odd}/ad_pages.parquet").count()
    ids = [r.capture_id for r in rejects.collect()]
    assert len(ids) == len(set(ids)) and 0 < len(ids) < n_pages
    assert {r.reject_reason for r in rejects.collect()} <= {"no offer", "no price", "no posting time"}
