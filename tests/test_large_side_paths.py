"""The join paths taken when a side is too large to broadcast give the same rows."""

import pytest
from conftest import as_bag

from dealscan import jobs, schemas
from dealscan.plans import inventory, pricing, scan


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(scan, "is_small", lambda df: False)
    for mod in (scan, pricing, inventory):
        monkeypatch.setattr(mod, "broadcast_if_small", lambda df: df)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_ads_from_pages_without_broadcasts(spark, odd, request):
    expected = as_bag(jobs.ads_from_pages(spark, odd).collect(), schemas.AD_COLUMNS)
    request.getfixturevalue("no_broadcasts")
    plan = jobs.ads_from_pages(spark, odd)
    assert "BroadcastHashJoin" not in plan._jdf.queryExecution().executedPlan().toString()
    assert as_bag(plan.collect(), schemas.AD_COLUMNS) == expected
