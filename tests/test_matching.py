"""The best-name join against scoring every pair with difflib."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

import pyoracle
from dealscan import jobs
from dealscan.operators import similarity
from dealscan.sources.tables import Tables


def run(spark, ads, cands, full_scores=False):
    a = spark.createDataFrame([(x,) for x in ads], "name string")
    c = spark.createDataFrame([(x,) for x in cands], "name string")
    out = similarity.best_matches(a, c, full_scores=full_scores).collect()
    return {r.name: (r.best_name, r.score) for r in out}


def test_hand_cases(spark):
    got = run(spark, ["GOL 1.0 X", "ABCDE", "onix hatch lt 1.0", None],
              ["GOL 1.0 A", "GOL 1.0 B", "ABCXY", "ONIX HATCH LT 1.0"])
    assert got["GOL 1.0 X"][0] == "GOL 1.0 B"
    assert got["ABCDE"] == ("ABCXY", 0.6)
    assert got["onix hatch lt 1.0"] == (None, None)
    assert got[""] == (None, None)


def agree(spark, ads, cands, full_scores=False):
    got = run(spark, ads, cands, full_scores)
    exp = pyoracle.best_names(ads, cands, full_scores=full_scores)
    assert set(got) == set(exp)
    for k, (name, score) in exp.items():
        assert got[k][0] == name, k
        if score is None:
            assert got[k][1] is None, k
        else:
            assert abs(got[k][1] - score) < 1e-12, k


def test_full_scores_hand_cases(spark):
    got = run(spark, ["onix hatch lt 1.0", None, "zzz", "GOL 1.0 A"],
              ["GOL 1.0 A", "ONIX HATCH LT 1.0"], full_scores=True)
    assert got["onix hatch lt 1.0"][0] is None and 0 < got["onix hatch lt 1.0"][1] < 0.6
    assert got[""] == (None, 0.0)
    assert got["zzz"] == (None, 0.0)
    assert got["GOL 1.0 A"] == ("GOL 1.0 A", 1.0)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="ABC 1.0xy", min_size=0, max_size=12), min_size=1, max_size=25),
       st.lists(st.text(alphabet="ABC 1.0X", min_size=1, max_size=12), min_size=1, max_size=25))
def test_random_names_full_scores_agree_with_difflib(spark, ads, cands):
    agree(spark, ads, cands, full_scores=True)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="ABC 1.0x", min_size=0, max_size=12), min_size=1, max_size=25),
       st.lists(st.text(alphabet="ABC 1.0X", min_size=1, max_size=12), min_size=1, max_size=25))
def test_random_names_agree_with_difflib(spark, ads, cands):
    agree(spark, ads, cands)


def test_trim_like_names_agree_with_difflib(spark):
    rng = random.Random(7)
    words = ["GOL", "ONIX", "1.0", "1.6", "FLEX", "MEC.", "AUT.", "LT", "Hatch", "4P", "16V", "TURBO"]
    cands = [" ".join(rng.sample(words, rng.randint(2, 6))) for _ in range(60)]
    ads = [c.lower() if i % 5 == 0 else c + " 4P" if i % 3 == 0 else " ".join(rng.sample(words, 3))
           for i, c in enumerate(cands)]
    agree(spark, ads, cands)
    agree(spark, ads, cands, full_scores=True)


def test_stored_names_agree_with_difflib(spark, odd):
    t = Tables(spark, odd)
    got = {r.car_model_name: (r.best_name, r.score) for r in jobs.ad_name_matches(spark, odd).collect()}
    cands = [r.modelo_nome for r in jobs._catalog(t).select("modelo_nome").collect()]
    ads = [r.car_model_name for r in t.ad_history.select("car_model_name").distinct().collect()]
    exp = pyoracle.best_names(ads, cands, full_scores=True)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in exp.items()}
    assert all(abs(got[k][1] - v[1]) < 1e-12 for k, v in exp.items())


def test_few_names_are_compared_character_by_character(monkeypatch):
    rng, compared = random.Random(3), []

    class Counted(similarity.SequenceMatcher):
        def ratio(self):
            compared.append(self.a)
            return super().ratio()

    # Many names of the same characters in another order, which character counts cannot tell apart.
    words = ["GOL", "1.0", "FLEX", "MEC.", "LT", "4P", "16V"]
    cands = list({" ".join(rng.sample(words, len(words))) for _ in range(2000)})
    ads = [" ".join(rng.sample(words, len(words))) + " 2P" for _ in range(20)]
    block = similarity.Block(cands)
    monkeypatch.setattr(similarity, "SequenceMatcher", Counted)
    found = [block.best(name, 0.0) for name in ads]
    monkeypatch.undo()
    assert found == [max((similarity.ratio(c, name), c) for c in cands) for name in ads]
    assert len(compared) < len(ads) * len(cands) / 20


def test_long_and_accented_names_agree_with_difflib():
    rng = random.Random(5)
    names = ["".join(rng.choice("aéÿĀŁ中𝄞 b") for _ in range(rng.choice([3, 60, 70, 300]))) for _ in range(60)]
    block = similarity.Block(names[20:])
    for name in [*names[:20], ""]:
        best = max((similarity.ratio(c, name), c) for c in names[20:])
        assert block.best(name, 0.0) == best
        assert block.best(name, 0.6) == (best if best[0] >= 0.6 else None)
