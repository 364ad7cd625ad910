"""Fixed lookup values: brands, model codes and month names.

They are small, fixed vocabularies, so they become map literals inside the
plan rather than joined tables: no shuffle and no broadcast to size-check.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price-guide brand ids and the brand names stored with the catalog.
BRAND_BY_ID = {
    "21": "FIAT",
    "22": "FORD",
    "23": "GM-CHEVROLET",
    "25": "HONDA",
    "26": "HYUNDAI",
    "29": "JEEP",
    "43": "NISSAN",
    "48": "RENAULT",
    "56": "TOYOTA",
    "59": "VW-VOLKSWAGEN",
}

# Search model code (lower case) to brand, for the models the scanner knows.
BRAND_BY_MODEL = {
    "cobalt": "GM-CHEVROLET",
    "cruze": "GM-CHEVROLET",
    "onix": "GM-CHEVROLET",
    "prisma": "GM-CHEVROLET",
    "s10": "GM-CHEVROLET",
    "spin": "GM-CHEVROLET",
    "tracker": "GM-CHEVROLET",
    "argo": "FIAT",
    "cronos": "FIAT",
    "mobi": "FIAT",
    "siena": "FIAT",
    "strada": "FIAT",
    "toro": "FIAT",
    "uno": "FIAT",
    "ecosport": "FORD",
    "fiesta": "FORD",
    "focus": "FORD",
    "fusion": "FORD",
    "ka": "FORD",
    "ka+": "FORD",
    "ka-mais": "FORD",
    "ranger": "FORD",
    "city": "HONDA",
    "civic": "HONDA",
    "fit": "HONDA",
    "hr-v": "HONDA",
    "wr-v": "HONDA",
    "creta": "HYUNDAI",
    "hb20": "HYUNDAI",
    "hb20s": "HYUNDAI",
    "compass": "JEEP",
    "renegade": "JEEP",
    "renegade1-8": "JEEP",
    "kicks": "NISSAN",
    "sentra": "NISSAN",
    "versa": "NISSAN",
    "captur": "RENAULT",
    "duster": "RENAULT",
    "kwid": "RENAULT",
    "logan": "RENAULT",
    "sandero": "RENAULT",
    "corolla": "TOYOTA",
    "etios": "TOYOTA",
    "hilux": "TOYOTA",
    "yaris": "TOYOTA",
    "amarok": "VW-VOLKSWAGEN",
    "crossfox": "VW-VOLKSWAGEN",
    "fox": "VW-VOLKSWAGEN",
    "gol": "VW-VOLKSWAGEN",
    "golf": "VW-VOLKSWAGEN",
    "jetta": "VW-VOLKSWAGEN",
    "polo": "VW-VOLKSWAGEN",
    "saveiro": "VW-VOLKSWAGEN",
    "up": "VW-VOLKSWAGEN",
    "virtus": "VW-VOLKSWAGEN",
    "voyage": "VW-VOLKSWAGEN",
}

# Model code aliases between the search site and the price guide.
MODEL_CODE_ALIAS = {
    "ka+": "ka-mais",
    "ka-mais": "ka+",
    "renegade1-8": "renegade",
}

# Portuguese month abbreviations (first three letters, lower case), January first.
MONTHS_PT = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Default search models of the lead report, as stored (upper case).
LEAD_MODELS = ["GOL", "UP", "ONIX", "HB20S", "HB20", "FIESTA", "SANDERO", "KA", "CIVIC", "COROLLA", "UNO"]


def map_literal(mapping: dict) -> Column:
    """A MapType literal built from a small Python dict."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key: Column) -> Column:
    """Value for ``key`` in a fixed map; null when absent or when ``key`` is null."""
    return F.try_element_at(map_literal(mapping), key)


def month_number(abbrev: Column) -> Column:
    """1..12 for a Portuguese month name (any case, first three letters), else null."""
    months = {m: i + 1 for i, m in enumerate(MONTHS_PT)}
    return lookup(months, F.lower(F.substring(abbrev, 1, 3)))
