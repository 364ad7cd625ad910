"""Field extraction from captured search and ad pages.

No HTML parser runs here: each page is a string column and every field is a
regular expression evaluated inside the JVM. The patterns tolerate either
quote style, reordered attributes, extra classes and newlines. They do not
handle an element nested inside another element of the same tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.functions import columns as C

ANCHOR = r"(?is)<a\b[^>]*>.*?</a>"
OPEN_TAG = r"(?is)^<[^>]*>"
PARAGRAPH = r"(?is)<p\b[^>]*>.*?</p>"
SPAN = r"(?is)<span\b[^>]*>.*?</span>"
LD_JSON = r"(?is)<script\b[^>]*\btype\s*=\s*[\"']application/ld\+json[\"'][^>]*>(.*?)</script>"

CARD_CLASS = "ad-list-link"
PHONE_CLASS = "sc-clNaTc"
DATE_CLASS = "ad-date"
CARD_TIME_CLASS = ["text", "mb5px"]
COUNT_CLASS = "qtd"


def _quote(text: str) -> str:
    return r"\Q" + text + r"\E"


def attr(tag: Column, name: str) -> Column:
    """Value of one attribute of an opening tag, with either quote style; null when absent."""
    pat = r"(?is)\s" + _quote(name) + r"\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
    found = tag.rlike(pat)
    value = F.concat(F.regexp_extract(tag, pat, 1), F.regexp_extract(tag, pat, 2),
                     F.regexp_extract(tag, pat, 3))
    return F.when(found, C.decode_entities(value))


def has_classes(element: Column, classes) -> Column:
    """True when the element's opening tag lists every class in ``classes``."""
    if isinstance(classes, str):
        classes = [classes]
    tag = F.regexp_extract(element, OPEN_TAG, 0)
    tokens = F.split(F.trim(F.coalesce(attr(tag, "class"), F.lit(""))), r"\s+")
    cond = F.lit(True)
    for c in classes:
        cond = cond & F.array_contains(tokens, c)
    return cond


def _elements_with_class(html: Column, element_pattern: str, classes) -> Column:
    return F.filter(F.regexp_extract_all(html, F.lit(element_pattern), 0),
                    lambda e: has_classes(e, classes))


def _first_element_text(html: Column, cls: str, tag: str = r"[a-z][a-z0-9]*") -> Column:
    """Text of the first element of a tag whose class list contains ``cls``; null when absent."""
    pat = (r"(?is)<(" + tag + r")\b[^>]*\sclass\s*=\s*([\"'])(?:[^\"']*\s)?" + _quote(cls)
           + r"(?:\s[^\"']*)?\2[^>]*>(.*?)</\1\s*>")
    inner = F.try_element_at(F.regexp_extract_all(html, F.lit(pat), 3), F.lit(1))
    return F.when(inner.isNotNull(), C.strip_tags(inner))


def cards(pages: DataFrame, card_class: str = CARD_CLASS, keep=("url", "captured_at", "brand",
                                                                 "model_code", "page")) -> DataFrame:
    """One row per anchor of ``card_class`` on each page, in page order (``pos`` from 0).

    Adds the link, the id attribute and the card's two time texts.
    """
    anchors = _elements_with_class(F.col("html"), ANCHOR, card_class)
    exploded = pages.select(*keep, F.posexplode(anchors).alias("pos", "card"))
    tag = F.regexp_extract(F.col("card"), OPEN_TAG, 0)
    times = F.filter(F.regexp_extract_all(F.col("card"), F.lit(PARAGRAPH), 0),
                     lambda p: has_classes(p, CARD_TIME_CLASS))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        C.evaluated_once(
            attr(tag, "href").alias("ad_link"),
            attr(tag, "id").alias("ad_id"),
            C.strip_tags(F.try_element_at(times, F.lit(1))).alias("day_text"),
            C.strip_tags(F.try_element_at(times, F.lit(2))).alias("time_text")),
    )


def search_cards(pages: DataFrame, card_class: str = CARD_CLASS) -> DataFrame:
    """Cards with their resolved posting time; an unreadable date gives ``bad date``."""
    c = cards(pages, card_class)
    posted = C.card_time(F.col("day_text"), F.col("time_text"), F.col("captured_at"))
    return (c.withColumn("posted_at", posted)
             .withColumn("reject_reason", F.when(F.col("posted_at").isNull(), F.lit("bad date")))
             .select("url", "captured_at", "brand", "model_code", "page", "pos", "ad_link", "ad_id",
                     "posted_at", "reject_reason"))


def search_links(pages: DataFrame, link_class: str = CARD_CLASS) -> DataFrame:
    """Only the links of the anchors of ``link_class``, in page order, duplicates kept."""
    anchors = _elements_with_class(F.col("html"), ANCHOR, link_class)
    hrefs = F.transform(anchors, lambda a: attr(F.regexp_extract(a, OPEN_TAG, 0), "href"))
    return pages.select("url", "captured_at", "model_code", "page",
                        F.posexplode(hrefs).alias("pos", "ad_link")) \
        .withColumn("pos", F.col("pos").cast("int"))


def result_total(html: Column) -> Column:
    """The search total: text of the third ``span.qtd`` without parentheses, dots or blanks."""
    spans = _elements_with_class(html, SPAN, COUNT_CLASS)
    third = C.strip_tags(F.try_element_at(spans, F.lit(3)))
    return F.regexp_replace(third, r"[()\.\s]", "").try_cast("int")


def pages_for_total(total: Column, per_page: int = 50) -> Column:
    """Result pages a search needs: ``total div per_page + 1`` (an exact multiple adds one)."""
    return (F.floor(total / F.lit(per_page)) + 1).cast("int")


def result_counts(pages: DataFrame) -> DataFrame:
    total = result_total(F.col("html"))
    return pages.select(
        "url", "captured_at", "brand", "model_code", "page",
        C.evaluated_once(total.alias("total")),
    ).withColumn("pages", pages_for_total(F.col("total"))) \
     .withColumn("reject_reason", F.when(F.col("total").isNull(), F.lit("missing count")))


def offer_script(html: Column) -> Column:
    """Text of the first JSON-LD script; null when the page has none."""
    found = F.try_element_at(F.regexp_extract_all(html, F.lit(LD_JSON), 1), F.lit(1))
    return found


OFFER_FIELDS = ["seller", "price", "brand", "model_date", "mileage", "transmission", "description",
                "body_type", "doors", "engine_name"]


def ad_offers(ad_pages: DataFrame, extra=()) -> DataFrame:
    """Offer fields of the first JSON-LD script of each ad page.

    Only the first script counts, even when it holds no offer. A page with
    no script or with invalid JSON gets ``no offer`` and null fields; JSON
    literals such as ``true`` elsewhere in the script do not matter.
    ``extra`` columns (for example the phone and posting line) are computed
    in the same pass over the HTML.
    """
    script = offer_script(F.col("html"))
    parsed = F.from_json(script, schemas.OFFER_JSON,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    df = ad_pages.select("capture_id", "url", "captured_at", C.evaluated_once(parsed.alias("o"), *extra))
    extra_names = [c for c in df.columns if c not in ("capture_id", "url", "captured_at", "o")]
    ok = F.col("o").isNotNull() & F.col("o._corrupt_record").isNull()
    item = "o.makesOffer.itemOffered"
    fields = {
        "seller": "o.name",
        "price": "o.makesOffer.priceSpecification.price",
        "brand": f"{item}.brand",
        "model_date": f"{item}.modelDate",
        "mileage": f"{item}.mileageFromOdometer",
        "transmission": f"{item}.vehicleTransmission",
        "description": f"{item}.description",
        "body_type": f"{item}.bodyType",
        "doors": f"{item}.numberOfDoors",
        "engine_name": f"{item}.vehicleEngine.name",
    }
    return df.select(
        "capture_id", "url", "captured_at",
        *[F.when(ok, F.col(path)).alias(name) for name, path in fields.items()],
        F.when(~ok, F.lit("no offer")).alias("reject_reason"),
        *extra_names,
    )


def posting_line(html: Column, date_class: str = DATE_CLASS) -> Column:
    """Text of the first ``p`` inside the first ``div`` of ``date_class``."""
    pat = (r"(?is)<div\b[^>]*\sclass\s*=\s*([\"'])(?:[^\"']*\s)?" + _quote(date_class)
           + r"(?:\s[^\"']*)?\1[^>]*>(.*?)</div\s*>")
    block = F.try_element_at(F.regexp_extract_all(html, F.lit(pat), 2), F.lit(1))
    para = F.try_element_at(F.regexp_extract_all(block, F.lit(r"(?is)<p\b[^>]*>(.*?)</p\s*>"), 1),
                            F.lit(1))
    return F.when(para.isNotNull(), C.strip_tags(para))


def ad_page_fields(ad_pages: DataFrame, phone_class: str = PHONE_CLASS) -> DataFrame:
    """Phone number and posting line shown on each ad page."""
    return ad_pages.select(
        "capture_id", "url", "captured_at",
        C.evaluated_once(_first_element_text(F.col("html"), phone_class).alias("phone"),
                         posting_line(F.col("html")).alias("posting_line")),
    )


def ad_posted_times(fields: DataFrame) -> DataFrame:
    """Posting time of each ad page and its text form ``dd-MM-yyyy HH:mm:00``."""
    posted = C.posted_time(F.col("posting_line"), F.col("captured_at"))
    return fields.select(
        "capture_id", "posting_line", posted.alias("posted_at"),
    ).withColumn("posted_text", F.date_format("posted_at", "dd-MM-yyyy HH:mm:00"))


def ad_page_details(ad_pages: DataFrame, phone_class: str = PHONE_CLASS) -> DataFrame:
    """Offer fields, phone, posting line and posting time of each ad page, in one pass."""
    df = ad_offers(ad_pages, extra=(
        _first_element_text(F.col("html"), phone_class).alias("phone"),
        posting_line(F.col("html")).alias("posting_line")))
    return df.withColumn("posted_at", C.posted_time(F.col("posting_line"), F.col("captured_at")))


def page_reject_reason() -> Column:
    """The first reason an ad page cannot yield an ad: no offer, no price, no posting time."""
    price_ok = C.digits_number(F.col("price")).isNotNull()
    return (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
            .when(~price_ok, F.lit("no price"))
            .when(F.col("posted_at").isNull(), F.lit("no posting time")))
