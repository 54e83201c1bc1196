"""The tables of listing documents, with expected rows worked out by hand.

All pages, ids, names and phone numbers are invented for the tests.
"""

import datetime as dt
import html
import json

import pytest

from made_up import SITE, detail_page
from rentscope.plans import detail_tables, listings

DAY = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)

OLD = {
    "id": 1,
    "type": "SALE",
    "sellerId": 5,
    "seller": {"id": 5, "name": "Old Name", "hideContactForm": True},
    "labels": [{"name": "gone", "slug": "g"}],
    "prices": [{"currency": "HUF", "amount": 90}, {"currency": "EUR", "amount": 3}],
    "parking": {"type": "STREET"},
}
NEW = {
    "id": 1,
    "type": "RENT",
    "clusterId": 77,
    "sellerId": 5,
    "locationId": 30,
    "availableFrom": "2026-10-05",
    "minimumRentalPeriodMonth": 99,  # the one of the property object counts
    "isActive": "true",
    "photoCount": 12,
    "neverDeclared": "x",
    "property": {
        "areaSize": 41.5,
        "hasElevator": True,
        "hasGardenAccess": "1",
        "isPetsAllowed": 0,
        "isSmokingAllowed": None,
        "minimumRentalPeriodMonth": 6,
        "type": "FLAT",
        "description": "Light &amp; quiet",
    },
    "seller": {"id": 5, "name": "NEW NAME ", "websiteUrl": "https://s.example", "office": None, "hideContactForm": 0, "realtorsProhibited": "maybe", "photo": "p"},
    "labels": [None, {"name": "new", "slug": "n"}, {"name": None}, {"name": "New"}],
    "heatingTypes": ["gas", None, "gas", "GAS"],
    "contactPhoneNumbers": {"numbers": ["+36 1 000", None, "+361000"]},
    "prices": [None, {"currency": "HUF", "amount": 100, "interval": {"m": 1}}, {"currency": "HUF", "amount": 200}],
    "parking": {"type": "GARAGE", "condition": "extra", "price": {"amount": 7.5, "currency": "EUR", "interval": {"y": 0, "m": 1, "d": 0}}},
    "utilityCosts": {"currency": "HUF", "amount": 15},
}
BARE = {"id": 2, "type": "RENT", "availableFrom": "as agreed", "labels": None, "heatingTypes": [], "prices": None}


def _event(event_id, content, day=0, run_id=1, url=None):
    when = DAY + dt.timedelta(days=day)
    return {"event_id": event_id, "handler": "detail", "run_id": run_id, "url": url or f"{SITE}{event_id}", "content": content, "fetched_at": when}


@pytest.fixture()
def saved(tmp_tables):
    """A listing saved twice, the older page delivered last, a bare one, and pages that hold no document."""
    new = _event(10, detail_page(NEW), day=2)
    return tmp_tables(
        page_log=[
            new,
            dict(new),
            _event(11, detail_page(BARE)),
            _event(20, None),
            _event(21, "<html><body><div id='other'></div></body></html>"),
            _event(22, "<html><body><div id='listing'></div></body></html>"),
            _event(23, detail_page(None, text='{"id": 3}xyz')),
            _event(24, detail_page(None, text='{"id": 3')),
            _event(25, detail_page(None, text="[1]")),
            _event(26, detail_page({"type": "RENT"})),
            _event(30, detail_page(OLD), day=1),
        ]
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_property_row_comes_from_the_latest_page(spark, saved):
    rows = {r.id: r.asDict() for r in detail_tables.normalise_detail_pages(spark, saved).collect()}
    assert set(rows) == {1, 2}
    known = {k: v for k, v in rows[1].items() if v is not None}
    assert known == {
        "id": 1,
        "cluster_id": 77,
        "location_id__id": 30,
        "seller_id__id": 5,
        "available_from": dt.datetime(2026, 10, 5),
        "area_size": 41.5,
        "has_elevator": 1.0,
        "has_garden_access": 1.0,
        "is_pets_allowed": 0.0,
        "minimum_rental_period_month": 6.0,
        "photo_count": 12.0,
        "is_active": 1.0,
        "offer_type": "RENT",
        "type": "FLAT",
        "description": "Light &amp; quiet",
    }
    assert {k: v for k, v in rows[2].items() if v is not None} == {"id": 2, "offer_type": "RENT"}


def test_related_tables_keep_the_first_element_of_the_latest_page(spark, saved):
    assert _rows(detail_tables.sellers(spark, saved)) == [(5, "NEW NAME ", "https://s.example", None, 0.0, None)]
    # The older page adds keys that the latest one does not have.
    assert _rows(detail_tables.prices(spark, saved)) == [(1, "EUR", 3, None, None, None), (1, "HUF", 100, None, 1.0, None)]
    assert _rows(detail_tables.label_rows(spark, saved)) == [(1, "New"), (1, "gone"), (1, "new")]
    assert _rows(detail_tables.heating_rows(spark, saved)) == [(1, "GAS"), (1, "gas")]
    assert _rows(detail_tables.contacts(spark, saved)) == [(1, "+36 1 000"), (1, "+361000")]
    assert _rows(detail_tables.parking_rows(spark, saved)) == [(1, "GARAGE", "extra", "EUR", 7.5, 0.0, 1.0, 0.0)]
    assert _rows(detail_tables.utility_costs(spark, saved)) == [(1, "HUF", 15, None, None, None)]


def test_pages_without_a_document_are_set_aside_with_the_first_reason(spark, saved):
    reasons = {r.event_id: r.reason for r in detail_tables.detail_quarantine(spark, saved).collect()}
    assert reasons == {20: "no_content", 21: "no_element", 22: "no_element", 23: "bad_json", 24: "bad_json", 25: "bad_json", 26: "no_id"}


# ------------------------------------------------------------------ locations


def _placed(event_id, document, places, day=0):
    attributes = {"data-listing": json.dumps(document), "data-location-hierarchy": json.dumps({"locations": places})}
    text = " ".join(f'{name}="{html.escape(value, quote=True)}"' for name, value in attributes.items())
    return _event(event_id, f'<html><body><div id="listing" {text}></div></body></html>', day)


def _rent(listing, location, amount):
    return {"id": listing, "type": "RENT", "locationId": location, "prices": [{"currency": "EUR", "amount": 1}, {"currency": "HUF", "amount": amount}]}


@pytest.fixture()
def mapped(tmp_tables):
    county = {"id": 1, "type": "COUNTY", "name": "Upper", "parentId": None}
    city = {"id": 2, "type": "CITY", "name": "Town", "parentId": 1, "usableInAd": True, "coordinates": {"lat": 1}}
    part = {"id": 3, "type": "DISTRICT", "name": "Part", "parentId": 2, "namePostfix": "th"}
    # Two places that name each other as parents.
    ring = [{"id": 8, "type": "CITY", "parentId": 9}, {"id": 9, "type": "CITY", "parentId": 8}]
    lost = {"id": 7, "type": "DISTRICT", "parentId": 404}
    return tmp_tables(
        page_log=[
            _placed(1, _rent(101, 3, 100), [county, None, city, part], day=1),
            _placed(2, _rent(102, 3, 300), [{**city, "name": "Old Town"}, *ring, lost]),
            _placed(3, _rent(103, 2, 200), []),
            _placed(4, _rent(104, 1, 900), []),
            _placed(5, {"id": 105, "type": "RENT", "locationId": 2}, []),
            _placed(6, {**_rent(106, 3, 5), "type": "SALE"}, []),
            _placed(7, {"id": 107, "type": "RENT", "locationId": 8}, []),
        ]
    )


def test_locations_and_their_ancestors(spark, mapped):
    rows = {r.id: r for r in detail_tables.locations(spark, mapped).collect()}
    assert set(rows) == {1, 2, 3, 7, 8, 9}
    assert (rows[2].name, rows[2].parent_id, rows[2].usable_in_ad, rows[2].coordinates) == ("Town", 1.0, 1.0, '{"lat":1}')
    assert rows[3].name_postfix == "th" and rows[1].parent_id is None
    found = _rows(listings.location_ancestors(spark, mapped))
    assert found == [
        (1, 1, 0, "COUNTY"),
        (2, 1, 1, "COUNTY"),
        (2, 2, 0, "CITY"),
        (3, 1, 2, "COUNTY"),
        (3, 2, 1, "CITY"),
        (3, 3, 0, "DISTRICT"),
        (7, 7, 0, "DISTRICT"),
        (8, 8, 0, "CITY"),
        (8, 9, 1, "CITY"),
        (9, 8, 1, "CITY"),
        (9, 9, 0, "CITY"),
    ]


def test_listings_count_in_every_area_above_them(spark, mapped):
    found = _rows(listings.listings_per_area(spark, mapped))
    assert found == [
        (1, "COUNTY", "Upper", 5, 200),  # 100, 200, 300, 900 and one without a rent
        (2, "CITY", "Town", 4, 200),
        (8, "CITY", None, 1, None),
        (9, "CITY", None, 1, None),
    ]


# ------------------------------------------------------------- current listings


def _listing(listing, seller_id=None, area=None, prices=(), **more):
    return detail_page({"id": listing, "type": "RENT", "sellerId": seller_id, "prices": list(prices), "property": {"areaSize": area}, **more})


def _huf(amount):
    return {"currency": "HUF", "amount": amount}


@pytest.fixture()
def offers(tmp_tables):
    store = [
        {"id": 5, "name": "five", "website_url": None, "agency": "A", "hide_contact_form": 1.0, "realtors_prohibited": None},
        {"id": 6, "name": "six", "website_url": None, "agency": None, "hide_contact_form": None, "realtors_prohibited": None},
        {"id": 9, "name": "not seen", "website_url": None, "agency": None, "hide_contact_form": None, "realtors_prohibited": None},
    ]
    five = {"id": 5, "name": "five ", "office": {"name": "A"}, "hideContactForm": False}
    return tmp_tables(
        page_log=[
            _event(1, _listing(1, 5, 50, [None, _huf(100)], clusterId=70, locationId=3, seller=five), run_id=1),
            _event(2, _listing(1, 5, 40, [_huf(200)], clusterId=70, locationId=3, seller=five), day=2, run_id=3),
            _event(3, _listing(1, 6, 10, [_huf(150)]), day=1, run_id=2),
            _event(4, _listing(1, 6, 10, [{"currency": "EUR", "amount": 1}]), day=3, run_id=4),
            _event(5, _listing(1, 5, 40, [_huf(200)], clusterId=70, locationId=3), day=4, run_id=5),
            _event(6, _listing(2, 5, None, [_huf(80)], clusterId=70, locationId=3, type="SALE"), run_id=1),
            _event(7, _listing(3, 7, 20, [_huf(200)], clusterId=71, locationId=3, seller={"id": 6, "name": "six"}), run_id=1),
            _event(8, _listing(4, None, 0, [_huf(200)], clusterId=70, locationId=3), run_id=1),
        ],
        seller_store=store,
    )


def test_prices_and_properties_over_the_runs(spark, offers):
    history = [tuple(r) for r in listings.price_history(spark, offers).filter("id = 1").orderBy("run_id").collect()]
    assert history == [(1, 1, 100, None, False), (1, 2, 150, 100, True), (1, 3, 200, 150, True), (1, 5, 200, 200, False)]
    then = {r.id: tuple(r)[1:] for r in listings.property_as_of_run(spark, offers, 2).collect()}
    assert then == {1: (3, "RENT", 6, 10.0), 2: (6, "SALE", 5, None), 3: (7, "RENT", 7, 20.0), 4: (8, "RENT", None, 0.0)}
    assert listings.property_as_of_run(spark, offers).filter("id = 1").first().event_id == 5


def test_current_listings_by_seller_cluster_and_district(spark, offers):
    assert _rows(listings.seller_portfolio(spark, offers)) == [(5, 2, 1, 40.0), (7, 1, 1, 20.0)]
    assert _rows(listings.cluster_duplicates(spark, offers)) == [(70, 3, 1, 1)]
    assert _rows(listings.rent_per_area(spark, offers)) == [(3, 2, 7.5, 5.0, 10.0)]
    assert _rows(listings.seller_orphans(spark, offers)) == [(3, 7), (4, None)]


def test_stored_sellers_against_the_latest_documents(spark, offers):
    assert _rows(listings.seller_updates(spark, offers)) == [
        (5, "hide_contact_form", "1.0", "0.0"),
        (5, "name", "five", "five "),
    ]
    merged = {r.id: r.name for r in listings.upsert_sellers(spark, offers).collect()}
    assert merged == {5: "five ", 6: "six", 9: "not seen"}
