"""Approximate queries stay within their stated error of the exact answer."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from rentscope.catalog import queries
from rentscope.plans import sql
from rentscope.plans.detail_tables import latest_documents
from rentscope.plans.listings import HUF, RENT, first_price


def test_approx_rent_quantiles_rank_error(spark, data_dir):
    base = str(data_dir / "sf0.01")
    d = latest_documents(spark, base, ("type", "locationId", "prices"))
    p = first_price()
    amounts = defaultdict(list)
    for r in (
        d.filter((F.col("doc.type") == RENT) & (p["currency"] == HUF))
        .select(F.col("doc.locationId").alias("loc"), p["amount"].alias("amount"))
        .collect()
    ):
        amounts[r.loc].append(r.amount)
    out = {r.location_id: r for r in queries()["approx_rent_quantiles"](spark, base).collect()}
    assert set(out) == set(amounts)
    for loc, values in amounts.items():
        row = out[loc]
        assert row.listings == len(values)
        ranked = sorted(v for v in values if v is not None)
        n = len(ranked)
        for q, p_ in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            if n == 0:
                assert q is None
                continue
            # 1-based positions the estimate holds in the sorted amounts.
            ranks = [i + 1 for i, v in enumerate(ranked) if v == q]
            assert ranks, (loc, q)
            target = math.ceil(p_ * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (loc, p_, q)
