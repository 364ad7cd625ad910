"""The learned fair price (held-out accuracy) and reposted cars (made-up pages, and all pairs in SQL)."""

import json
import random
from decimal import Decimal

import duckdb
import pyoracle
import pytest
from pyspark.sql import functions as F

from dealscan import jobs
from dealscan.plans import valuation
from dealscan.sources.tables import Tables


def test_fair_price_beats_a_constant_on_held_out_ads(spark, sf001):
    rows = valuation._training_rows(Tables(spark, sf001).ad_history)
    bucket = F.abs(F.xxhash64("ad_id")) % 5
    train, test = rows.where(bucket != 0), rows.where(bucket == 0)
    model = valuation.price_model().fit(train)
    scored = model.transform(test)
    mean_label = train.agg(F.avg("label")).first()[0]
    err = scored.select(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("m"),
                        F.avg(F.abs(F.lit(mean_label) - F.col("label"))).alias("b")).first()
    assert err.m < 0.8 * err.b


def test_fair_prices_rank_every_current_ad_once(spark, sf001):
    out = valuation.fair_prices(Tables(spark, sf001).ad_history)
    ranks = sorted(r.rank for r in out.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_reposts_pair_one_car_and_not_one_text(spark):
    # Made-up offers: 2 is 1 reposted with a small edit in capitals, 3 shares the text but has other mileage,
    # 4 has another text, 5 has no mileage, 6 is a later page of ad 1 without a description.
    base = " ".join(f"palavra{i}" for i in range(200))
    rows = [
        (1, "https://ads.example.com/x-601", base, "Ford", "2016", "KA 1.0", "35.000", "20000"),
        (2, "https://ads.example.com/x-602", base.upper() + "  REVISADO", "Ford", "2016", "Ka 1.0", "35000", "19000"),
        (3, "https://ads.example.com/x-603", base, "Ford", "2016", "KA 1.0", "70.000", "15000"),
        (4, "https://ads.example.com/x-604", "outro carro", "Ford", "2016", "KA 1.0", "35.000", "20000"),
        (5, "https://ads.example.com/x-605", base, "Ford", "2016", "KA 1.0", None, "20000"),
        (6, "https://ads.example.com/x-601", " ", "Ford", "2016", "KA 1.0", "35.000", "1"),
    ]
    offers = spark.createDataFrame(rows, "capture_id long, url string, description string, brand string, model_date string, "
                                         "engine_name string, mileage string, price string") \
        .withColumn("captured_at", F.timestamp_seconds("capture_id")).withColumn("later", F.lit(0))
    assert [tuple(r) for r in valuation.reposts(offers).collect()] == [("601", "602", 200 / 201, Decimal("-1000.00"))]


def test_only_ads_that_share_their_car_are_compared(spark):
    # Made-up offers: 701 was captured twice at once and is put up again as 702; 703 is the only one of its car, and so is 704 since its
    # mileage was corrected; 705 has no description, and one page has no address.
    text = "carro muito bom e completo"
    rows = [
        (1, "https://ads.example.com/x-701", text, "35.000"), (1, "https://ads.example.com/x-701", text, "35.000"),
        (2, "https://ads.example.com/x-702", text, "35.000"), (3, "https://ads.example.com/x-703", text, "90.000"),
        (4, "https://ads.example.com/x-704", text, "35.000"), (5, "https://ads.example.com/x-704", text, "36.000"),
        (6, "https://ads.example.com/x-705", None, "35.000"), (7, None, text, "35.000"),
    ]
    offers = spark.createDataFrame(rows, "capture_id long, url string, description string, mileage string").select(
        "*", F.timestamp_seconds("capture_id").alias("captured_at"), F.lit(0).alias("later"), F.lit("20000").alias("price"),
        F.lit("Ford").alias("brand"), F.lit("2016").alias("model_date"), F.lit("KA 1.0").alias("engine_name"))
    ads = valuation._comparable_ads(valuation._described_pages(offers).checkpoint())
    assert sorted(str(r.id) for r in ads.collect()) == ["701", "702", "None"]
    assert dict(ads.dtypes)["description"] == "string" and "words" not in ads.columns  # word lists are twice as large
    assert [tuple(r) for r in valuation.reposts(offers).collect()] == [("701", "702", 1.0, Decimal("0.00"))]
    assert valuation.reposts(offers.limit(0)).collect() == []


def test_ads_to_compare_are_found_by_one_number(spark):
    # Made-up offers: one text on two cars, each offered twice.
    rows = [(i, f"https://ads.example.com/x-80{i}", "carro muito bom e completo", f"{i % 2 + 1}0.000") for i in range(4)]
    offers = spark.createDataFrame(rows, "capture_id long, url string, description string, mileage string").select(
        "*", F.timestamp_seconds("capture_id").alias("captured_at"), F.lit(0).alias("later"), F.lit("20000").alias("price"),
        F.lit("Ford").alias("brand"), F.lit("2016").alias("model_date"), F.lit("KA 1.0").alias("engine_name"))
    found = valuation.reposts(offers)
    assert sorted((r.ad_id, r.repost_id) for r in found.collect()) == [("800", "802"), ("801", "803")]
    assert "hashpartitioning(car" not in found._jdf.queryExecution().executedPlan().toString()


def test_ads_of_a_common_car_are_compared_only_if_they_can_be_alike(spark):
    # Made-up ads of one car: 60 with random words of one vocabulary, and a copy of each with some of its words exchanged.
    draw = random.Random(5)
    texts = [draw.sample(range(1000), draw.randint(20, 120)) for _ in range(60)]
    texts += [t[draw.randint(0, len(t) // 5):] + draw.sample(range(1000, 2000), draw.randint(0, len(t) // 8)) for t in texts]
    ads = spark.createDataFrame([(f"{i:03}", ["car"], [f"w{w}" for w in t]) for i, t in enumerate(texts)], "id string, car array<string>, words array<string>") \
        .withColumn("captured_at", F.timestamp_seconds(F.lit(0)))
    alike = {(f"{i:03}", f"{j:03}") for i, a in enumerate(texts) for j, b in enumerate(texts) if i < j and 5 * len({*a} & {*b}) >= 4 * len({*a} | {*b})}
    found = [tuple(r) for r in valuation._likely_pairs(ads).collect()]
    assert len(found) == len({*found}) and 20 < len(alike) < 60 and alike <= {*found} and len(found) < 100


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reposts_equal_a_comparison_of_all_pairs(spark, data_root, folder, tmp_path):
    t = Tables(spark, f"{data_root}/{folder}")
    valuation.captured_offers(t.ad_pages, t.repost_pages).write.parquet(f"{tmp_path}/offers")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW offers AS SELECT * FROM read_parquet('{tmp_path}/offers/*.parquet')")
    want = con.execute(valuation.REPOSTS_SQL).fetchall()
    got = [tuple(r) for r in jobs.near_duplicate_ads(spark, f"{data_root}/{folder}").collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cars_are_followed_through_their_reposts(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    cars = {}
    for pair in jobs.near_duplicate_ads(spark, folder).collect():
        ids = cars.get(pair.ad_id, {pair.ad_id}) | cars.get(pair.repost_id, {pair.repost_id})
        cars.update(dict.fromkeys(ids, ids))
    captures = {}
    for later, table in enumerate(("ad_pages", "repost_pages")):
        for r in pyoracle.rows(folder, table):
            page = pyoracle.Page()
            page.feed(r["html"])
            try:
                price = json.loads(page.script)["makesOffer"]["priceSpecification"]["price"]
            except (TypeError, KeyError, ValueError):
                price = None
            price = str(price).replace(".", "")
            captures.setdefault(r["url"].split("-")[-1], []).append(
                (r["captured_at"], r["capture_id"], later, Decimal(price) if price.isdigit() else None))
    want = {}
    for ids in cars.values():
        seen = sorted((c for i in ids for c in captures[i]), key=lambda c: c[:3])
        prices = [c[3] for c in seen if c[3] is not None] or [None]
        change = None if prices[0] is None else prices[-1] - prices[0]
        want[min(ids)] = (sorted(ids), seen[0][0], seen[-1][0], (seen[-1][0].date() - seen[0][0].date()).days, prices[0], prices[-1], change)
    got = jobs.reposted_cars(spark, folder).collect()
    assert want and {r.car_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
