"""Independent answers computed with the standard library (json, ast, html.parser, difflib).

They share no regular expression or Spark code with the library, so agreement
with them checks the extraction end to end.
"""
import ast
import datetime as dt
import json
import re
from difflib import SequenceMatcher
from html.parser import HTMLParser

import pyarrow.parquet as pq

def rows(d, t):
    return pq.read_table(f"{d}/{t}.parquet").to_pylist()

def price_records(d):
    out = []
    for r in rows(d, "price_payloads"):
        parts = r["url"].split("/")
        rec = dict(url=r["url"], captured_at=r["captured_at"], brand_id=parts[-3], model_id=parts[-2],
                   year_code=re.sub(r"\.json$", "", parts[-1]), body=r["body"])
        try:
            obj = json.loads(r["body"])
        except Exception:
            obj = None
        fields = ["name", "veiculo", "key", "referencia", "ano_modelo", "preco"]
        if isinstance(obj, dict) and "error" not in obj:
            for f in fields:
                v = obj.get(f)
                rec[f] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
            rec["reject_reason"] = None
        else:
            for f in fields: rec[f] = None
            rec["reject_reason"] = "error" if isinstance(obj, dict) else "unparsable"
        out.append(rec)
    return out

def seed_rows(d):
    out = []
    for r in rows(d, "seed"):
        yc = r["year_codes"]
        try:
            v = ast.literal_eval(yc) if yc is not None else None
            if not isinstance(v, list): v = None
            else: v = [str(x) for x in v]
        except Exception:
            v = None
        out.append(dict(model_code=r["model_code"], brand_id=r["brand_id"], model_id=r["model_id"], year_codes=v))
    return out

def directory_records(d):
    out = []
    for r in rows(d, "directory_lines"):
        s = r["line"].strip()
        if s.endswith(","): s = s[:-1].rstrip()
        try:
            obj = json.loads(s)
        except Exception:
            continue
        if not isinstance(obj, dict): continue
        rec = {"brand_id": r["brand_id"]}
        for f in ["fipe_marca", "name", "marca", "key", "id", "fipe_name"]:
            v = obj.get(f); rec[f] = None if v is None else str(v)
        out.append(rec)
    return out

class Cards(HTMLParser):
    def __init__(self, cls):
        super().__init__(convert_charrefs=True); self.cls = cls; self.cards = []; self.cur = None; self.p = None
    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a" and self.cls in (a.get("class") or "").split():
            self.cur = {"href": a.get("href"), "id": a.get("id"), "ps": []}
        elif tag == "p" and self.cur is not None:
            c = (a.get("class") or "").split()
            self.p = [] if ("text" in c and "mb5px" in c) else None
    def handle_endtag(self, tag):
        if tag == "a" and self.cur is not None:
            self.cards.append(self.cur); self.cur = None
        elif tag == "p" and self.p is not None and self.cur is not None:
            self.cur["ps"].append("".join(self.p).strip()); self.p = None
    def handle_data(self, data):
        if self.p is not None: self.p.append(data)

MONTHS = ["jan","fev","mar","abr","mai","jun","jul","ago","set","out","nov","dez"]

def card_time(day, hm, ref):
    if day is None or hm is None: return None
    m = re.fullmatch(r"\s*(\d{1,2}):(\d{2})\s*", hm)
    if not m: return None
    h, mi = int(m.group(1)), int(m.group(2))
    day = day.strip()
    try:
        if day == "Hoje": d0 = ref.date()
        elif day == "Ontem": d0 = ref.date() - dt.timedelta(days=1)
        else:
            mm = re.fullmatch(r"(\d{1,2})\s+(\S+)", day)
            if not mm: return None
            mon = mm.group(2)[:3].lower()
            if mon not in MONTHS: return None
            mn = MONTHS.index(mon) + 1
            y = ref.year - 1 if mn > ref.month else ref.year
            d0 = dt.date(y, mn, int(mm.group(1)))
        return dt.datetime(d0.year, d0.month, d0.day, h, mi)
    except ValueError:
        return None

def search_cards(d):
    out = []
    for r in rows(d, "search_pages"):
        p = Cards("ad-list-link"); p.feed(r["html"]); p.close()
        for i, c in enumerate(p.cards):
            ps = c["ps"]
            t = card_time(ps[0] if len(ps) > 0 else None, ps[1] if len(ps) > 1 else None, r["captured_at"])
            out.append(dict(url=r["url"], captured_at=r["captured_at"], brand=r["brand"], model_code=r["model_code"],
                            page=r["page"], pos=i, ad_link=c["href"], ad_id=c["id"], posted_at=t,
                            reject_reason=None if t else "bad date"))
    return out

class Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.script = None; self.in_script = False; self.buf = []
        self.phone = None; self.phone_depth = None; self.phone_buf = []
        self.in_date = 0; self.date_done = False; self.p_buf = None; self.posting = None
        self.stack = []
    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = (a.get("class") or "").split()
        if tag == "script" and a.get("type") == "application/ld+json" and self.script is None:
            self.in_script = True; self.buf = []
        if self.phone is None and self.phone_depth is None and "sc-clNaTc" in cls:
            self.phone_depth = tag; self.phone_buf = []
        if tag == "div" and "ad-date" in cls and not self.date_done and not self.in_date:
            self.in_date = 1
        elif tag == "div" and self.in_date:
            self.in_date += 1
        if tag == "p" and self.in_date and self.posting is None and self.p_buf is None:
            self.p_buf = []
    def handle_endtag(self, tag):
        if tag == "script" and self.in_script:
            self.script = "".join(self.buf); self.in_script = False
        if self.phone_depth == tag and self.phone is None:
            self.phone = "".join(self.phone_buf).strip(); self.phone_depth = "done"
        if tag == "p" and self.p_buf is not None:
            self.posting = "".join(self.p_buf).strip()
            self.p_buf = None
        if tag == "div" and self.in_date:
            self.in_date -= 1
            if self.in_date == 0: self.date_done = True
    def handle_data(self, data):
        if self.in_script: self.buf.append(data)
        if self.phone_depth not in (None, "done"): self.phone_buf.append(data)
        if self.p_buf is not None: self.p_buf.append(data)

def ad_details(d):
    out = []
    for r in rows(d, "ad_pages"):
        p = Page(); p.feed(r["html"]); p.close()
        rec = dict(capture_id=r["capture_id"], url=r["url"], phone=p.phone, posting_line=p.posting)
        obj = None
        if p.script is not None:
            try: obj = json.loads(p.script)
            except Exception: obj = None
        ok = isinstance(obj, dict)
        def g(*path):
            cur = obj
            for k in path:
                if not isinstance(cur, dict) or k not in cur: return None
                cur = cur[k]
            if cur is None: return None
            return cur if isinstance(cur, str) else json.dumps(cur)
        item = ("makesOffer", "itemOffered")
        f = dict(seller=("name",), price=("makesOffer", "priceSpecification", "price"), brand=item + ("brand",),
                 model_date=item + ("modelDate",), mileage=item + ("mileageFromOdometer",),
                 transmission=item + ("vehicleTransmission",), description=item + ("description",),
                 body_type=item + ("bodyType",), doors=item + ("numberOfDoors",), engine_name=item + ("vehicleEngine", "name"))
        for k, path in f.items(): rec[k] = g(*path) if ok else None
        rec["reject_reason"] = None if ok else "no offer"
        out.append(rec)
    return out


def best_names(ad_names, candidates, cutoff=0.6, full_scores=False):
    """Best candidate per ad name by scoring every pair.

    With ``full_scores`` the best score is kept below the cutoff too (the name is then null).
    """
    cands = sorted({c for c in candidates if c is not None})
    out = {}
    for b in {"" if x is None else x for x in ad_names}:
        best = None
        for a in cands:
            s = SequenceMatcher(None, a, b, autojunk=False).ratio()
            if (full_scores or s >= cutoff) and (best is None or (s, a) > best):
                best = (s, a)
        if best is None:
            out[b] = (None, None)
        else:
            out[b] = (best[1] if best[0] >= cutoff else None, best[0])
    return out


BRANDS = {"21": "FIAT", "22": "FORD", "23": "GM-CHEVROLET", "25": "HONDA", "26": "HYUNDAI", "29": "JEEP",
          "43": "NISSAN", "48": "RENAULT", "56": "TOYOTA", "59": "VW-VOLKSWAGEN"}
SIZES = ["1.0", "1.3", "1.4", "1.5", "1.6", "1.7", "1.8", "2.0", "2.2", "2.3", "2.4", "2.5", "2.7", "2.8",
         "3.0", "3.2", "3.4", "4.0"]
ALIAS = {"ka+": "ka-mais", "ka-mais": "ka+", "renegade1-8": "renegade"}


def money(text):
    from decimal import Decimal, InvalidOperation
    if text is None:
        return None
    t = re.sub(r"R\$|[\s\u00a0.]", "", text).replace(",", ".")
    if t == "":
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e10") else None


def engine(name):
    found = [s for s in SIZES if s in name]
    return found[-1] if found else "1.0"


def gearbox(name):
    if "Mec" in name or "MEC" in name:
        return "MEC"
    if "Aut" in name or "AUT" in name:
        return "AUT"
    return "MEC"


def latest_usable(d, captured_before=None):
    best = {}
    for r in price_records(d):
        if r["reject_reason"] is not None:
            continue
        if captured_before is not None and r["captured_at"] >= captured_before:
            continue
        k = (r["captured_at"], r["body"])
        if r["url"] not in best or k > best[r["url"]][0]:
            best[r["url"]] = (k, r)
    return {u: v[1] for u, v in best.items()}


def catalog(d, year_min="2009", captured_before=None):
    latest = latest_usable(d, captured_before)
    seen = {}
    for r in seed_rows(d):
        seen.setdefault(r["model_id"], r)
    out = []
    for s in seen.values():
        marca = BRANDS.get(s["brand_id"])
        if marca is None:
            continue
        for pos, yc in enumerate(s["year_codes"] or []):
            if yc is None or yc < year_min:
                continue
            url = f"https://prices.example.com/api/v1/carros/veiculo/{s['brand_id']}/{s['model_id']}/{yc}.json"
            p = latest.get(url)
            if p is None or p["name"] is None or p["preco"] is None:
                continue
            ano = "ZERO KM" if p["ano_modelo"] == "32000" else p["ano_modelo"]
            out.append(dict(marca=marca, modelo_code=s["model_code"].upper(), modelo_nome=p["name"].upper(),
                            ano=ano, potencia=engine(p["name"]), transm=gearbox(p["name"]),
                            preco=money(p["preco"]), model_id=s["model_id"], year_code=yc, pos=pos))
    return out


def first_prices(cat):
    best = {}
    for r in cat:
        key = tuple(r[c] for c in ["marca", "modelo_code", "modelo_nome", "ano", "potencia", "transm"])
        order = (int(r["model_id"]), r["model_id"], r["pos"])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    return {k: v[1] for k, v in best.items()}


def bands(cat):
    out = {}
    for r in cat:
        key = tuple(r[c] for c in ["marca", "modelo_code", "ano", "potencia", "transm"])
        lo, hi, n = out.get(key, (None, None, 0))
        p = r["preco"]
        if p is not None:
            lo = p if lo is None else min(lo, p)
            hi = p if hi is None else max(hi, p)
        out[key] = (lo, hi, n + 1)
    return out


def price_code(code):
    c = code.lower()
    return ALIAS.get(c, c).upper()
