"""The rent level over weeks and the stored versions of sellers, on small made-up tables."""

import datetime as dt
import html
import json

import pytest

from rentscope.plans.listings import rent_index, seller_store_versions


def _rent(event_id, listing, when, amount, **fields):
    document = {"id": listing, "type": "RENT", "prices": [None, {"currency": "HUF", "amount": amount}], **fields}
    attr = html.escape(json.dumps(document), quote=True)
    return {
        "event_id": event_id,
        "handler": "detail",
        "run_id": 1,
        "url": f"https://flats.example/{listing}",
        "content": f'<html><body><div id="listing" data-listing="{attr}"></div></body></html>',
        "fetched_at": when.replace(tzinfo=dt.timezone.utc),
    }


def test_rent_index_follows_listings_seen_in_both_weeks(spark, tmp_tables):
    monday = dt.datetime(2026, 9, 7)
    week = dt.timedelta(days=7)
    rows = [
        _rent(1, 1, monday, 50),
        _rent(2, 1, monday + dt.timedelta(days=6, hours=23), 100),  # the later one counts
        _rent(3, 2, monday, 100),
        _rent(4, 1, monday + week, 200),
        _rent(5, 2, monday + week, 200),
        _rent(6, 3, monday + week, 9000),  # new: changes the mix, not the level
        _rent(7, 3, monday + 3 * week, 10),  # the week between is missing, so there is no pair
        _rent(8, 3, monday + 4 * week, 5),
        _rent(9, 2, monday + 4 * week, 0),
        _rent(10, 1, monday + 4 * week, 7, type="SALE"),
    ]
    rows.append(dict(rows[3]))
    out = rent_index(spark, tmp_tables(page_log=rows)).orderBy("week_start").collect()
    assert [r.week_start for r in out] == [(monday + i * week).date() for i in range(5)]
    assert [r.pairs for r in out] == [0, 2, 0, 0, 1]
    assert [r.rent_index for r in out] == pytest.approx([100, 200, 200, 200, 100])


def test_versions_of_a_seller_spread_over_several_partitions(spark, tmp_tables):
    start = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    names = ["a", "a", "b", None, None, "a "] * 40
    rows = [
        {"id": 7, "stored_at": start + dt.timedelta(hours=i), "name": n, "website_url": None, "agency": "x",
         "hide_contact_form": 1.0, "realtors_prohibited": None}
        for i, n in enumerate(names)
    ]
    base = tmp_tables(seller_versions=rows[::-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = seller_store_versions(spark, base).orderBy("stored_at").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r.version_no for r in out] == list(range(1, len(rows) + 1))
    expected = [[]] + [["name"] if a != b else [] for a, b in zip(names, names[1:])]
    assert [r.changed_fields for r in out] == expected
