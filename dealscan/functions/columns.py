"""Column expressions that clean one attribute each.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.functions import lookups

# Engine sizes in litres, ascending; the last one found in a trim name wins.
ENGINE_SIZES = ["1.0", "1.3", "1.4", "1.5", "1.6", "1.7", "1.8", "2.0", "2.2", "2.3", "2.4", "2.5",
                "2.7", "2.8", "3.0", "3.2", "3.4", "4.0"]

# The older scanner only told 1.0 from 1.6 engines, in this order.
ENGINE_SIZES_SHORT = ["1.0", "1.6"]

NEW_CAR_YEAR = "32000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluated_once(*cols: Column) -> Column:
    """A generator yielding ``cols`` (each aliased) as columns, computed exactly once per row.

    A filter on a computed column is pushed below the projection that
    computes it, with the column's expression copied into the filter, so a
    filter on a parsed field would parse every page twice (or more, once per
    filter and per use in a ``CASE``). Generator output cannot be copied that
    way: selecting this one-element ``inline`` keeps each parse at one
    evaluation per row, while filters on the other columns still reach the
    scan.
    """
    return F.inline(F.array(F.struct(*cols)))


def engine_size(name, default: str = "1.0") -> Column:
    """Largest listed engine size found as a substring of the name, else ``default``."""
    found = F.filter(F.array(*[F.lit(s) for s in ENGINE_SIZES]),
                     lambda s: F.coalesce(_col(name), F.lit("")).contains(s))
    return F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(default))


def engine_size_short(name) -> Column:
    """The older rule: ``1.0`` if the name holds it, else ``1.6`` if it holds that, else null."""
    n = _col(name)
    expr = F.lit(None).cast("string")
    for size in reversed(ENGINE_SIZES_SHORT):
        expr = F.when(n.contains(size), F.lit(size)).otherwise(expr)
    return expr


def transmission(name) -> Column:
    """``MEC`` when the name says manual, else ``AUT`` when it says automatic, else ``MEC``.

    Case-sensitive, manual tested first: ``Aut./Mec.`` is manual.
    """
    n = F.coalesce(_col(name), F.lit(""))
    return (F.when(n.contains("Mec") | n.contains("MEC"), F.lit("MEC"))
            .when(n.contains("Aut") | n.contains("AUT"), F.lit("AUT"))
            .otherwise(F.lit("MEC")))


def money(text) -> Column:
    """Brazilian money text to DECIMAL(12,2): ``R$ 41.250,00`` -> 41250.00.

    Removes the currency sign, blanks and thousands dots, reads the comma as
    the decimal mark; anything that is then not a number gives null.
    """
    cleaned = F.regexp_replace(_col(text), r"R\$|[\s\u00a0.]", "")
    cleaned = F.translate(cleaned, ",", ".")
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned).try_cast(schemas.MONEY)


def digits_number(text, dtype: str = "decimal(20,2)") -> Column:
    """Text with its dots removed, read as a number; null when that is not a number."""
    return F.regexp_replace(_col(text), r"\.", "").try_cast(dtype)


def year_label(ano, label: str = "ZERO KM") -> Column:
    """The price guide's new-car year code ``32000`` gets a label; other years stay as text."""
    a = _col(ano)
    return F.when(a == NEW_CAR_YEAR, F.lit(label)).otherwise(a)


def mileage_thousands(text) -> Column:
    """Odometer text cut at its first dot, as an integer: ``35.000`` -> 35, ``900`` -> 900."""
    return F.substring_index(_col(text), ".", 1).try_cast("int")


def model_code_alias(code) -> Column:
    """Swap a model code between its search-site and price-guide spellings."""
    c = _col(code)
    return F.coalesce(lookups.lookup(lookups.MODEL_CODE_ALIAS, c), c)


def price_model_code(stored_code) -> Column:
    """The code a stored ad is priced under: upper of the alias of its lower-case code."""
    return F.upper(model_code_alias(F.lower(_col(stored_code))))


def brand_from_id(brand_id) -> Column:
    return lookups.lookup(lookups.BRAND_BY_ID, _col(brand_id))


def brand_from_model(code) -> Column:
    return lookups.lookup(lookups.BRAND_BY_MODEL, _col(code))


def ad_id_from_link(link) -> Column:
    """The text after the link's last hyphen (the whole link when it has none)."""
    return F.substring_index(_col(link), "-", -1)


def age_years(year, as_of_year: int) -> Column:
    """Years since the model year; negative for future model years."""
    return (F.lit(as_of_year) - _col(year)).cast("int")


def _rolled_year(month: Column, ref: Column) -> Column:
    """A month later than the month of ``ref`` (the capture time) belongs to the previous year."""
    return F.when(month > F.month(ref), F.year(ref) - 1).otherwise(F.year(ref))


def _clock(hm: Column):
    parts = F.regexp_extract(hm, r"^\s*(\d{1,2}):(\d{2})\s*$", 1), F.regexp_extract(hm, r"^\s*(\d{1,2}):(\d{2})\s*$", 2)
    return parts[0].try_cast("int"), parts[1].try_cast("int")


def card_time(day_text, clock_text, ref) -> Column:
    """Posting time of a search card relative to the page's capture time.

    ``Hoje`` is the capture day, ``Ontem`` the day before, otherwise a day
    and a Portuguese month abbreviation in the capture year, or the year
    before when that month comes after the capture month. Invalid dates and
    times give null.
    """
    d = F.trim(_col(day_text))
    r = _col(ref)
    hh, mm = _clock(_col(clock_text))
    rel_day = (F.when(d == "Hoje", F.to_date(r))
               .when(d == "Ontem", F.date_sub(F.to_date(r), 1)))
    day_num = F.regexp_extract(d, r"^(\d{1,2})\s+\S+$", 1).try_cast("int")
    mon_num = lookups.month_number(F.regexp_extract(d, r"^\d{1,2}\s+(\S+)$", 1))
    named = F.try_make_timestamp_ntz(_rolled_year(mon_num, r), mon_num, day_num, hh, mm, F.lit(0))
    relative = F.try_make_timestamp_ntz(F.year(rel_day), F.month(rel_day), F.dayofmonth(rel_day),
                                        hh, mm, F.lit(0))
    return F.when(rel_day.isNotNull(), relative).otherwise(named)


def posted_time(line, ref) -> Column:
    """Posting time from an ad page line ``Inserido em: 14 Junho às 09:05``.

    After the prefix, tokens 1, 2 and 4 are day, month name and ``HH:MM``;
    the year follows the same rule as :func:`card_time`.
    """
    rest = F.regexp_extract(_col(line), r"Inserido em:\s*(.*)$", 1)
    toks = F.split(F.trim(rest), r"\s+")
    day_num = F.try_element_at(toks, F.lit(1)).try_cast("int")
    mon_num = lookups.month_number(F.try_element_at(toks, F.lit(2)))
    hh, mm = _clock(F.try_element_at(toks, F.lit(4)))
    r = _col(ref)
    return F.when(rest == "", F.lit(None)).otherwise(
        F.try_make_timestamp_ntz(_rolled_year(mon_num, r), mon_num, day_num, hh, mm, F.lit(0)))


def decode_entities(text) -> Column:
    """Decode the common HTML character references (ampersand last)."""
    t = _col(text)
    for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"),
                    ("&apos;", "'"), ("&nbsp;", "\u00a0"), ("&amp;", "&")]:
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return t


def strip_tags(text) -> Column:
    """Remove tags, decode entities and trim surrounding whitespace."""
    t = F.regexp_replace(_col(text), r"<[^>]*>", "")
    t = decode_entities(t)
    return F.regexp_replace(t, r"^[\s\u00a0]+|[\s\u00a0]+$", "")
