"""Latest search captures: chosen per page url before parsing, on both join paths."""

import datetime as dt

import pytest

from dealscan.plans import listings

# Made-up search pages: one url captured twice (the newer capture shows no cards), one captured once.
CARD = ('<a class="ad-list-link" id="{i}" href="https://ads.example.com/carro-{i}">'
        '<p class="text mb5px">Hoje</p><p class="text mb5px">10:00</p></a>')


def pages(spark):
    t1, t2 = dt.datetime(2019, 6, 1, 9), dt.datetime(2019, 6, 2, 9)
    rows = [
        ("FORD", "ka", 1, "https://s.example.com/ka?o=1", CARD.format(i=1) + CARD.format(i=2), t1),
        ("FORD", "ka", 1, "https://s.example.com/ka?o=1", "<div>no results</div>", t2),
        ("FIAT", "uno", 1, "https://s.example.com/uno?o=1", CARD.format(i=3), t1),
        ("FIAT", "uno", 2, "https://s.example.com/uno?o=2", CARD.format(i=4) + CARD.format(i=4), t2),
    ]
    return spark.createDataFrame(rows, "brand string, model_code string, page int, url string, html string, "
                                       "captured_at timestamp_ntz")


@pytest.mark.parametrize("small", [True, False])
def test_latest_capture_per_url_on_both_paths(spark, monkeypatch, small):
    monkeypatch.setattr(listings, "is_small", lambda df: small)
    got = sorted((r.model_code, r.ad_id) for r in listings.active_ad_ids(pages(spark)).collect())
    # the newer, empty capture of the ka page replaces the older one's cards
    assert got == [("UNO", "3"), ("UNO", "4")]
    cards = sorted((r.url, r.pos, r.ad_id) for r in listings.latest_cards(pages(spark)).collect())
    assert cards == [("https://s.example.com/uno?o=1", 0, "3"), ("https://s.example.com/uno?o=2", 0, "4"),
                     ("https://s.example.com/uno?o=2", 1, "4")]


def test_search_page_plan_against_a_window_over_first_pages(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from dealscan.sources import pages as P
    from dealscan.sources.tables import Tables

    pages_ = Tables(spark, sf001).search_pages
    firsts = pages_.where(F.col("page") == 1).select(
        "brand", "model_code", "captured_at", P.result_total(F.col("html")).alias("total"))
    w = Window.partitionBy("brand", "model_code")
    latest = firsts.withColumn("_m", F.max("captured_at").over(w)).where(F.col("captured_at") == F.col("_m"))
    totals = {}
    for r in latest.where(F.col("total").isNotNull()).collect():
        totals.setdefault((r.brand, r.model_code), r.total)
    expected = sorted((b, m, p) for (b, m), t in totals.items() for p in range(1, t // 50 + 2))
    got = sorted((r.brand, r.model_code, r.page) for r in listings.search_page_plan(pages_).collect())
    assert got == expected
