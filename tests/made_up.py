"""Made-up listing documents for the tests; ids, names and prices are invented."""

import html
import json

SITE = "https://flats.example/"


def detail_page(document, text=None):
    """A detail page with ``document`` embedded, or ``text`` as it stands in its place."""
    value = html.escape(json.dumps(document) if text is None else text, quote=True)
    return f'<html><body><div id="listing" data-listing="{value}"></div></body></html>'


def rental(listing, amount=200_000, area=50, rooms=2, location=7, **more):
    prices = [{"currency": "HUF", "amount": amount}]
    return {
        "id": listing,
        "type": "RENT",
        "locationId": location,
        "prices": prices,
        "property": {"areaSize": area, "roomCount": rooms},
        **more,
    }
