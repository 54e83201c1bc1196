"""Per-page readers: one saved page in, plain Python values out.

These are the only row-level Python pieces of the library.  Spark calls them
a hundred pages at a time (see ``rentscope.functions.extract``); everything after
them — JSON parsing, typing, dedup, joins, aggregation — runs in the JVM.
"""

from __future__ import annotations

import re

from rentscope.functions.html import Document, parse
from rentscope.functions.layouts import NEW_RESULT_CARD, CardLayout

# Image the site shows instead of a listing that was taken down.
ERROR_IMAGE_SRC = "https://flats.example/images/error-404.svg"
# Placeholder text of a phone number that was not revealed.
HIDDEN_NUMBER = "%number%"
# Text of seller links ("all listings of the advertiser / office").
SELLER_LINK_TEXT = "sszes hird"
# Word after the total on a search start page ("hits").
TOTAL_WORD = "találat"
# JSON attribute of a search card and the id attribute next to it.
CARD_JSON_ATTR = "data-listings-page--results-listing-listing-value"
CARD_ID_ATTR = "data-listing-id"
# Location line of a search card: the first class string found wins.
LOC_CLASSES = (
    "d-block fw-500 fs-7 text-onyx font-family-secondary",
    "d-block fs-7 text-gray-900",
)
# Attribute block of a search card and its inner row.
ATTR_ROOT_CLASS = "d-flex flex-column justify-content-between h-100"
ATTR_ROW_TOKEN = "justify-content-start"
ATTR_PAIR_TOKEN = "d-flex"

# Search cards name the floor area like the newer result-list cards do.
_AREA_RULE = next(rule for rule in NEW_RESULT_CARD.fields if rule.name == "area_size")

_PRICE_TEXT = re.compile(r"\s+Ft/hó")
_LINK_HREF = re.compile(r"^/\d")


def _doc(content) -> Document | None:
    if not isinstance(content, str):
        return None
    return parse(content)


# ---------------------------------------------------------------- detail pages


def detail_document(content):
    """Attributes of the first element with id ``listing``, and the error image.

    Returns ``(has_element, listing_json, hierarchy_json, error_image)``.
    """
    doc = _doc(content)
    if doc is None:
        return (False, None, None, False)
    el = doc.find_by_id("listing")
    gone = any(e.tag == "img" and e.attrs.get("src") == ERROR_IMAGE_SRC for e in doc.elements)
    if el is None:
        return (False, None, None, gone)
    return (True, el.attrs.get("data-listing"), el.attrs.get("data-location-hierarchy"), gone)


# ------------------------------------------------------------ detail-log pages


def detail_state(content):
    """Contact state of a detail-log page.

    Returns ``(number_present, phone_number, listing_gone, link_keys, link_hrefs,
    hero_present, seller_main, seller_sub)``.  A missing page reads as empty.
    """
    doc = _doc(content if isinstance(content, str) else "")
    phone = doc.find(cls="contact-phone-number")
    gone = any(e.tag == "img" and e.attrs.get("src") == ERROR_IMAGE_SRC for e in doc.elements)
    links = {}  # a later link of the same key replaces an earlier one
    for a in doc.find_all(tag="a"):
        text = a.text()
        if SELLER_LINK_TEXT in text:
            words = text.split()
            links[words[0].lower() if words else ""] = a.attrs.get("href")
    keys, hrefs = list(links), list(links.values())
    hero = None
    for e in doc.elements[1:]:
        if e.tag == "div" and e.attrs.get("id") == "hero-contact":
            hero = e
            break
    main = sub = None
    if hero is not None:
        main = sub = ""
        for e in doc.descendants(hero):
            if "text-onyx" in e.classes or "fs-6" in e.classes:
                main = e.text()
                break
        for e in doc.descendants(hero):
            if "d-block" in e.classes or "fs-7" in e.classes:
                sub = e.text()
                break
    return (
        phone is not None,
        phone.text() if phone is not None else "",
        gone,
        keys,
        hrefs,
        hero is not None,
        main,
        sub,
    )


# ------------------------------------------------------------ result-list pages


def _apply_rule(doc: Document, card, rule):
    kind, arg = rule.kind, rule.arg
    if kind == "attr":
        return card.attrs.get(arg)
    if kind == "attr_tail":
        return card.attrs.get(arg, "")[1:]
    if kind == "class_text":
        el = doc.find(card, cls=arg)
        return None if el is None else el.stripped_text()
    if kind == "label_next_span":
        for span in doc.find_all(card, tag="span"):
            if span.text() == arg:
                nxt = doc.find_next(span, "span")
                return "" if nxt is None else nxt.text().strip()
        return None
    if kind == "span_class_text":
        el = doc.find(card, tag="span", cls=arg)
        return "" if el is None else el.text().strip()
    raise ValueError(kind)


def layout_cards(content, layouts: tuple[CardLayout, ...]):
    """Cards of every layout, layouts in the given order, cards in document order.

    Yields ``(card_no, layout_name, {field: value})`` with ``card_no`` from 1.
    """
    doc = _doc(content)
    if doc is None:
        return
    card_no = 0
    for layout in layouts:
        for card in doc.find_all(tag=layout.card_tag, cls=layout.card_class):
            card_no += 1
            yield card_no, layout.name, {r.name: _apply_rule(doc, card, r) for r in layout.fields}


def page_links(content):
    """hrefs of anchors pointing at a listing id (``/`` then a digit), in order."""
    doc = _doc(content)
    if doc is None:
        return []
    out = []
    for a in doc.find_all(tag="a"):
        href = a.attrs.get("href")
        if href is not None and _LINK_HREF.match(href):
            out.append(href)
    return out


# ----------------------------------------------------------------- search pages


def search_page(source):
    """``(cards, total_text)`` of a search page's HTML.

    ``total_text`` is the first text node containing the total word, or null.
    """
    doc = _doc(source)
    if doc is None:
        return (0, None)
    cards = len(doc.find_all(tag="a", cls="listing-card"))
    total = None
    for t in doc.root.text_nodes():
        if TOTAL_WORD in t:
            total = t
            break
    return (cards, total)


def search_card_ids(source):
    """The id attribute of every listing card of a search page, null where a card has none."""
    doc = _doc(source)
    return [] if doc is None else [card.attrs.get(CARD_ID_ATTR) for card in doc.find_all(tag="a", cls="listing-card")]


def search_cards(source):
    """One dict per ``a.listing-card`` of a search page, in document order."""
    doc = _doc(source)
    if doc is None:
        return
    for card_no, card in enumerate(doc.find_all(tag="a", cls="listing-card"), start=1):
        price = ""
        for t in card.text_nodes():
            if _PRICE_TEXT.search(t):
                price = t
                break
        loc = None
        for cls in LOC_CLASSES:
            for e in doc.descendants(card):
                if e.tag == "span" and e.attrs.get("class") == cls:
                    loc = e.text()
                    break
            if loc is not None:
                break
        labels, values, spans = [], [], []
        has_block = False
        root = None
        for e in doc.descendants(card):
            if e.attrs.get("class") == ATTR_ROOT_CLASS:
                root = e
                break
        if root is not None:
            row = doc.find(root, tag="div", cls=ATTR_ROW_TOKEN)
            if row is not None:
                has_block = True
                for pair in doc.find_all(row, tag="div", cls=ATTR_PAIR_TOKEN):
                    texts = [s.text() for s in doc.find_all(pair, tag="span")]
                    labels.append(texts[0] if texts else None)
                    values.append(texts[1] if len(texts) > 1 else None)
                    spans.append(len(texts))
        yield {
            "card_no": card_no,
            "href": card.attrs.get("href"),
            "listing_id_attr": card.attrs.get(CARD_ID_ATTR),
            "card_json": card.attrs.get(CARD_JSON_ATTR),
            "price_text": price,
            "loc_text": "" if loc is None else loc,
            "area_text": _apply_rule(doc, card, _AREA_RULE),
            "has_attr_block": has_block,
            "attr_labels": labels,
            "attr_values": values,
            "attr_spans": spans,
        }
