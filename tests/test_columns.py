"""Hand-written cases for the column functions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dealscan.functions import columns as C

REF = dt.datetime(2019, 6, 15, 12, 0)


def one(spark, expr, *values, schema="a string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_engine_size(spark):
    got = one(spark, C.engine_size(F.col("a")), "X 2.0/1.6", "X 1.3i", "X 1.2", None)
    assert got == ["2.0", "1.3", "1.0", "1.0"]


def test_engine_size_short(spark):
    assert one(spark, C.engine_size_short(F.col("a")), "X 1.6/1.0", "X 2.0", "X 1.6") == ["1.0", None, "1.6"]


def test_transmission(spark):
    got = one(spark, C.transmission(F.col("a")), "Aut.", "AUTHENTIQUE", "Aut./Mec.", "aut", "CVT", None)
    assert got == ["AUT", "AUT", "MEC", "MEC", "MEC", "MEC"]


def test_money(spark):
    got = one(spark, C.money(F.col("a")), "R$ 41.250,00", "R$ 1.234,50", "", None, "31000", "abc")
    assert got == [Decimal("41250.00"), Decimal("1234.50"), None, None, Decimal("31000.00"), None]


def test_year_label(spark):
    assert one(spark, C.year_label(F.col("a")), "32000", "2016", None) == ["ZERO KM", "2016", None]


def test_mileage(spark):
    assert one(spark, C.mileage_thousands(F.col("a")), "35.000", "900", "", "35000", "x") == [35, 900, None, 35000, None]


def test_alias(spark):
    got = one(spark, C.model_code_alias(F.col("a")), "ka+", "ka-mais", "renegade1-8", "gol")
    assert got == ["ka-mais", "ka+", "renegade", "gol"]
    assert one(spark, C.price_model_code(F.col("a")), "KA-MAIS", "ONIX") == ["KA+", "ONIX"]


def test_ad_id_from_link(spark):
    got = one(spark, C.ad_id_from_link(F.col("a")),
              "https://ads.example.com/df/autos/gol-1-6-2016-600000007", "nohyphen")
    assert got == ["600000007", "nohyphen"]


def test_card_time(spark):
    df = spark.createDataFrame(
        [("Hoje", "09:05", REF), ("20 Dez", "10:00", REF), ("30 jun", "08:00", REF), ("29 fev", "08:00", REF),
         ("Ontem", "23:59", dt.datetime(2019, 1, 1, 1, 0)), ("Hoje", "", REF), ("5 Xyz", "08:00", REF)],
        "d string, t string, r timestamp_ntz")
    got = [r[0] for r in df.select(C.card_time(F.col("d"), F.col("t"), F.col("r"))).collect()]
    assert got == [dt.datetime(2019, 6, 15, 9, 5), dt.datetime(2018, 12, 20, 10, 0),
                   dt.datetime(2019, 6, 30, 8, 0), None, dt.datetime(2018, 12, 31, 23, 59), None, None]


def test_posted_time(spark):
    df = spark.createDataFrame(
        [("Inserido em: 5 Setembro às 08:30", REF), ("Inserido em: 14 Junho às 09:05", REF),
         ("Inserido em: 29 Fevereiro às 10:00", REF), (None, REF)],
        "l string, r timestamp_ntz")
    got = [r[0] for r in df.select(C.posted_time(F.col("l"), F.col("r"))).collect()]
    assert got == [dt.datetime(2018, 9, 5, 8, 30), dt.datetime(2019, 6, 14, 9, 5), None, None]


def test_age(spark):
    assert one(spark, C.age_years(F.col("a"), 2019), 2016, 2020, None, schema="a int") == [3, -1, None]
