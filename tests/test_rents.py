"""Expected rents: right size, and no listing's own price in its own estimate."""

import random
import statistics
from math import exp, log

import numpy as np

from made_up import SITE, detail_page, rental
from rentscope.plans import rents
from test_small_tables import page


def estimates(spark, tmp_tables, documents):
    rows = [page(n, "detail", 1, SITE + str(d["id"]), detail_page(d), 1) for n, d in enumerate(documents)]
    return {r.id: r for r in rents.expected_rents(spark, tmp_tables(page_log=rows)).collect()}


def made_up_rentals(n):
    draw = random.Random(1)
    out = []
    for i in range(n):
        area, place = draw.randint(25, 140), draw.randint(1, 5)
        amount = round(5000 * area**0.9 * (1 + place / 10) * draw.uniform(0.85, 1.15))
        out.append(rental(i, amount, area, 1 + area // 30, place))
    return out


def refitted(documents, left_out):
    """The estimate for one listing from a plain fit over the others."""

    def features(d):
        p = d["property"]
        usable = [isinstance(v, (int, float)) and v > 0 for v in (p["areaSize"], p["roomCount"])]
        return [1.0] + [f for v, ok in zip((p["areaSize"], p["roomCount"]), usable) for f in (log(1 + v) if ok else 0.0, 0.0 if ok else 1.0)]

    own = documents[left_out]
    rest = [d for n, d in enumerate(documents) if n != left_out]
    x = np.array([features(d) for d in rest])
    y = np.array([log(d["prices"][0]["amount"]) for d in rest])
    fit = np.linalg.solve(x.T @ x + np.diag([0.0, 1, 1, 1, 1]), x.T @ y)
    near = [t - fit @ f for t, f, d in zip(y, x, rest) if own["locationId"] is not None and d["locationId"] == own["locationId"]]
    return exp(fit @ features(own) + sum(near) / (len(near) + rents.DISTRICT_PRIOR))


def test_estimates_equal_a_fit_without_the_listing(spark, tmp_tables):
    documents = made_up_rentals(60)
    documents[3]["property"]["areaSize"] = documents[4]["property"]["roomCount"] = None
    documents[5]["locationId"] = None
    documents[6]["property"]["areaSize"] = "NaN"
    got = estimates(spark, tmp_tables, documents)
    assert len(got) == 60
    for n in (0, 3, 4, 5, 6, 30):
        assert abs(got[n].expected_rent / refitted(documents, n) - 1) < 1e-3
        assert got[n].ratio == got[n].amount / got[n].expected_rent
    errors = [abs(log(r.expected_rent / r.amount)) for r in got.values()]
    middle = statistics.median(r.amount for r in got.values())
    assert statistics.mean(errors) <= 0.7 * statistics.mean(abs(log(middle / r.amount)) for r in got.values())
    documents[8]["prices"][0]["amount"] *= 40
    changed = estimates(spark, tmp_tables, documents)
    assert changed[8].expected_rent == got[8].expected_rent  # to the last bit
    assert changed[9].expected_rent != got[9].expected_rent


def test_few_listings(spark, tmp_tables):
    assert estimates(spark, tmp_tables, [rental(1)])[1].expected_rent is None
    two = estimates(spark, tmp_tables, [rental(1, 100_000), rental(2, 300_000), dict(rental(3), type="SALE")])
    assert set(two) == {1, 2}
    assert abs(two[1].expected_rent / 300_000 - 1) < 1e-3 and abs(two[2].expected_rent / 100_000 - 1) < 1e-3
    other_currency = dict(rental(4), prices=[{"currency": "EUR", "amount": 900}, {"currency": "HUF", "amount": 1}])
    assert estimates(spark, tmp_tables, [other_currency]) == {}


def test_error_bound_on_the_sample_tables(spark, data_dir):
    rows = rents.expected_rents(spark, str(data_dir / "sf0.01")).collect()
    middle = statistics.median(r.amount for r in rows)
    error = statistics.mean(abs(log(r.expected_rent / r.amount)) for r in rows)
    assert error <= 0.7 * statistics.mean(abs(log(middle / r.amount)) for r in rows)
