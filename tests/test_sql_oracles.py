"""Queries against their plain-SQL statements, run by DuckDB over the same tables."""

import decimal

import duckdb
import pytest
from conftest import as_bag

from dealscan import jobs
from dealscan.plans import inventory, leads, listings, market

CASES = {
    "leads": (jobs.leads, leads.LEADS_SQL),
    "ad_ages": (jobs.ad_ages, market.AD_AGES_SQL),
    "ad_price_history": (jobs.ad_price_history, market.PRICE_HISTORY_SQL),
    "ad_relisting_by_phone": (jobs.ad_relisting_by_phone, market.RELISTING_BY_PHONE_SQL),
    "daily_new_listings": (jobs.daily_new_listings, market.DAILY_NEW_LISTINGS_SQL),
    "market_gap_summary": (jobs.market_gap_summary, market.MARKET_GAP_SUMMARY_SQL),
    "ad_latest": (jobs.ad_latest, inventory.AD_LATEST_SQL),
    "ad_duplicate_groups": (jobs.ad_duplicate_groups, inventory.DUPLICATE_GROUPS_SQL),
    "ad_price_gaps": (jobs.ad_price_gaps, inventory.PRICE_GAPS_SQL),
    "ad_history_validation": (jobs.ad_history_validation, inventory.VALIDATION_SQL),
    "targets_from_position": (jobs.targets_from_position, listings.TARGETS_FROM_POSITION_SQL),
    "model_code_aliases": (jobs.model_code_aliases, listings.MODEL_CODE_ALIASES_SQL),
    "lead_changes": (jobs.lead_changes, leads.LEAD_CHANGES_SQL),
    "dealer_inventory": (jobs.dealer_inventory, leads.DEALER_INVENTORY_SQL),
    "seller_price_cuts": (jobs.seller_price_cuts, market.SELLER_PRICE_CUTS_SQL),
    "model_depreciation": (jobs.model_depreciation, market.MODEL_DEPRECIATION_SQL),
    "price_drop_to_sale": (jobs.price_drop_to_sale, market.PRICE_DROP_TO_SALE_SQL),
    "first_year_searches": (jobs.first_year_searches, listings.FIRST_YEAR_SEARCHES_SQL),
    "time_to_sale": (jobs.time_to_sale, market.TIME_TO_SALE_SQL),
}

TABLES = ["ad_history", "targets", "seed", "price_payloads", "search_pages", "ad_pages", "directory_lines"]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def rounded(rows, cols):
    out = []
    for r in rows:
        out.append({c: round(r[c], 9) if isinstance(r[c], float) else
                    (decimal.Decimal(r[c]) if isinstance(r[c], decimal.Decimal) else r[c]) for c in cols})
    return out


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    fn, sql = CASES[name]
    d = str(data_root / folder)
    cols, expected = duck(d, sql)
    got = fn(spark, d)
    assert got.columns == cols
    assert as_bag(rounded(got.collect(), cols), cols) == as_bag(rounded(expected, cols), cols)


def test_leads_come_out_in_gap_order(spark, sf001):
    cols, expected = duck(sf001, leads.LEADS_SQL)
    got = [(r.price_diff, r.ad_id) for r in jobs.leads(spark, sf001).collect()]
    assert got == [(r["price_diff"], r["ad_id"]) for r in expected]
