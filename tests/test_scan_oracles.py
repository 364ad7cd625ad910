"""Search and ad-page jobs against plain-Python answers built on standard-library parsing."""

import datetime as dt
import re
from collections import Counter

import pyoracle
import pytest
from conftest import as_bag

from dealscan import jobs

MONTHS = pyoracle.MONTHS


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return str(data_root / request.param)


def latest_cards(folder):
    cards = pyoracle.search_cards(folder)
    newest = {}
    for c in cards:
        newest[c["url"]] = max(newest.get(c["url"], c["captured_at"]), c["captured_at"])
    return [c for c in cards if c["captured_at"] == newest[c["url"]]]


def is_recent(c, days=30):
    return c["posted_at"] is not None and c["posted_at"] >= c["captured_at"] - dt.timedelta(days=days)


def test_recent_cards(spark, folder):
    exp = [c for c in pyoracle.search_cards(folder) if is_recent(c)]
    cols = ["url", "captured_at", "pos", "model_code", "ad_link", "ad_id", "posted_at"]
    assert as_bag(jobs.recent_cards(spark, folder).collect(), cols) == as_bag(exp, cols)


def test_active_ids_and_run_counts(spark, folder):
    cards = latest_cards(folder)
    exp = {(c["model_code"].upper(), c["ad_id"]) for c in cards}
    got = [(r.model_code, r.ad_id) for r in jobs.active_ad_ids(spark, folder).collect()]
    assert sorted(got) == sorted(exp)
    counts = {}
    for c in cards:
        n = counts.setdefault(c["model_code"], [0, 0, 0])
        n[0] += 1
        n[1] += is_recent(c)
        n[2] += c["posted_at"] is None
    got_c = {r.model_code: [r.cards, r.recent, r.bad_dates] for r in jobs.search_run_counts(spark, folder).collect()}
    assert got_c == counts


def test_first_page_links(spark, folder):
    exp = [dict(model_code=c["model_code"], page=c["page"], pos=c["pos"], ad_link=c["ad_link"])
           for c in latest_cards(folder) if c["page"] <= 4]
    cols = ["model_code", "page", "pos", "ad_link"]
    assert as_bag(jobs.first_page_links(spark, folder).collect(), cols) == as_bag(exp, cols)


def test_card_captures(spark, folder):
    latest = {}
    for r in pyoracle.rows(folder, "ad_pages"):
        k = (r["captured_at"], r["capture_id"])
        if r["url"] not in latest or k > latest[r["url"]]:
            latest[r["url"]] = k
    exp = []
    for c in pyoracle.search_cards(folder):
        hit = latest.get(c["ad_link"])
        exp.append(dict(url=c["url"], captured_at=c["captured_at"], pos=c["pos"], ad_id=c["ad_id"],
                        ad_link=c["ad_link"], capture_id=hit[1] if hit else None,
                        reject_reason=None if hit else "not captured"))
    cols = ["url", "captured_at", "pos", "ad_id", "ad_link", "capture_id", "reject_reason"]
    assert as_bag(jobs.card_captures(spark, folder).collect(), cols) == as_bag(exp, cols)


def posted(line, ref):
    if line is None:
        return None
    m = re.search(r"Inserido em:\s*(.*)$", line)
    if not m:
        return None
    toks = m.group(1).split()
    try:
        day, mon, hm = int(toks[0]), toks[1][:3].lower(), toks[3]
        h, mi = re.fullmatch(r"(\d{1,2}):(\d{2})", hm).groups()
        mn = MONTHS.index(mon) + 1
        y = ref.year - 1 if mn > ref.month else ref.year
        return dt.datetime(y, mn, day, int(h), int(mi))
    except (IndexError, ValueError, AttributeError):
        return None


def test_posted_times_mileage_and_ids(spark, folder):
    details = pyoracle.ad_details(folder)
    caps = {r["capture_id"]: r["captured_at"] for r in pyoracle.rows(folder, "ad_pages")}
    exp = []
    for r in details:
        p = posted(r["posting_line"], caps[r["capture_id"]])
        exp.append(dict(capture_id=r["capture_id"], posting_line=r["posting_line"], posted_at=p,
                        posted_text=p.strftime("%d-%m-%Y %H:%M:00") if p else None))
    cols = ["capture_id", "posting_line", "posted_at", "posted_text"]
    assert as_bag(jobs.ad_posted_times(spark, folder).collect(), cols) == as_bag(exp, cols)

    def km(t):
        if t is None:
            return None
        head = t.split(".")[0].strip()
        return int(head) if re.fullmatch(r"[+-]?\d+", head) else None
    exp_km = [dict(capture_id=r["capture_id"], mileage=r["mileage"], car_km=km(r["mileage"])) for r in details]
    kcols = ["capture_id", "mileage", "car_km"]
    assert as_bag(jobs.ad_mileage(spark, folder).collect(), kcols) == as_bag(exp_km, kcols)
    urls = {r["url"] for r in details}
    got_ids = {r.url: r.ad_id for r in jobs.ad_ids_from_links(spark, folder).collect()}
    assert got_ids == {u: u.split("-")[-1] for u in urls}


def test_page_rejects(spark, folder):
    details = pyoracle.ad_details(folder)
    caps = {r["capture_id"]: r["captured_at"] for r in pyoracle.rows(folder, "ad_pages")}
    exp = []
    for r in details:
        price = r["price"]
        ok_price = price is not None and re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", price.replace(".", "")) \
            is not None
        if r["reject_reason"]:
            reason = "no offer"
        elif not ok_price:
            reason = "no price"
        elif posted(r["posting_line"], caps[r["capture_id"]]) is None:
            reason = "no posting time"
        else:
            continue
        exp.append(dict(capture_id=r["capture_id"], url=r["url"], reject_reason=reason))
    cols = ["capture_id", "url", "reject_reason"]
    assert as_bag(jobs.ad_page_rejects(spark, folder).collect(), cols) == as_bag(exp, cols)


def test_pattern_prices(spark, folder):
    latest = pyoracle.latest_usable(folder)
    exp = []
    for r in pyoracle.ad_details(folder):
        if r["model_date"] is None:
            continue
        name = r["engine_name"] or ""
        eng = "1.0" if "1.0" in name else "1.6" if "1.6" in name else None
        best = None
        if eng is not None:
            for p in latest.values():
                if p["ano_modelo"] == r["model_date"] and p["veiculo"] is not None and eng in p["veiculo"].lower():
                    k = (int(p["model_id"]), p["model_id"], p["year_code"])
                    if best is None or k < best[0]:
                        best = (k, pyoracle.money(p["preco"]))
        exp.append(dict(capture_id=r["capture_id"], engine=eng, fipe=best[1] if best else None))
    cols = ["capture_id", "engine", "fipe"]
    assert as_bag(jobs.ad_pattern_prices(spark, folder).collect(), cols) == as_bag(exp, cols)


def test_rejected_cards_and_their_report(spark, folder):
    chosen = {}
    for c in latest_cards(folder):
        key, order = (c["model_code"], c["ad_id"]), (c["page"], c["pos"])
        if is_recent(c) and (key not in chosen or order < chosen[key][0]):
            chosen[key] = order, c
    captured, latest = {r["capture_id"]: r["captured_at"] for r in pyoracle.rows(folder, "ad_pages")}, {}
    for page in pyoracle.ad_details(folder):
        order = captured[page["capture_id"]], page["capture_id"]
        if page["url"] not in latest or order > latest[page["url"]][0]:
            latest[page["url"]] = order, page
    rejects, cards = [], Counter()
    for _, c in chosen.values():
        page = latest.get(c["ad_link"], (None, None))[1]
        price = (page["price"] or "").replace(".", "") if page else ""
        reason = "not captured" if not page else page["reject_reason"] or (None if re.fullmatch(r"\d{1,10}", price) else "no price")
        cards[c["model_code"].upper()] += 1
        if reason:
            rejects.append((c["model_code"].upper(), c["ad_id"], reason))
    found = jobs.card_rejects(spark, folder).select("ad_id", "reject_reason").collect()
    assert Counter(tuple(r) for r in found) == Counter(r[1:] for r in rejects) and rejects
    report = {(r.car_model_code, r.reject_reason): (r.cards, round(r.share_pct, 9)) for r in jobs.scan_reject_report(spark, folder).collect()}
    assert report == {k: (n, round(100 * n / cards[k[0]], 9)) for k, n in Counter((m, reason) for m, _, reason in rejects).items()}
