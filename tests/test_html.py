"""Page readers on small hand-written pages (all markup below is made up)."""

from rentscope.functions import pages as P
from rentscope.functions.html import parse
from rentscope.functions.layouts import RESULT_LIST_LAYOUTS, layout_from_dict

NBSP = " "


def test_tree_handles_void_and_unclosed_tags():
    doc = parse('<div id="a"><br><p>one<p>two<img src="x"><span>t</span></div><i>after')
    div = doc.find_by_id("a")
    assert [e.tag for e in doc.descendants(div)] == ["br", "p", "p", "img", "span"]
    assert doc.find(tag="i").text() == "after"
    assert div.text() == "onetwot"


def test_entities_are_decoded_in_attributes_and_text():
    doc = parse('<div id="listing" data-listing="{&quot;id&quot;:1, &quot;t&quot;:&quot;a&amp;b&quot;}">x &lt; y</div>')
    el = doc.find_by_id("listing")
    assert el.get("data-listing") == '{"id":1, "t":"a&b"}'
    assert el.text() == "x < y"


def test_detail_document_missing_element_and_error_image():
    assert P.detail_document(None) == (False, None, None, False)
    page = f'<main><img src="{P.ERROR_IMAGE_SRC}"></main>'
    assert P.detail_document(page) == (False, None, None, True)
    page = '<div id="listing" data-location-hierarchy="{}"></div>'
    assert P.detail_document(page) == (True, None, "{}", False)


def test_detail_state_flags_links_and_hero():
    hidden = (
        '<div id="hero-contact"><span class="text-onyx fs-6">Seller A</span>'
        '<div class="contact-phone-number">%number%</div></div>'
        '<a href="/h/1">Hirdető összes hirdetése</a><a href="/h/2">hirdető  összes hirdetése</a>'
        '<a href="/o/1">Iroda összes hirdetése</a><a href="/x">other</a>'
    )
    present, number, gone, keys, hrefs, hero, main, sub = P.detail_state(hidden)
    assert present and number == "%number%" and not gone and hero
    assert keys == ["hirdető", "iroda"] and hrefs == ["/h/2", "/o/1"]  # the later link of a key counts
    assert (main, sub) == ("Seller A", "")
    empty = P.detail_state(None)
    assert empty[0] is False and empty[5] is False and empty[6] is None and empty[7] is None


def test_old_and_new_cards_in_order():
    page = (
        '<div class="listing" data-id="7"><div class="price"> 100 <b>000</b> Ft </div>'
        '<span class="listing__address">Street 1</span></div>'
        '<a class="listing-card" href="/42?x=y"><span class="text-onyx fw-bold"> 250' + NBSP + '000 Ft/hó </span>'
        '<span class="d-block">Town</span><span>Alapterület</span><span> 41 m² </span>'
        '<span>Erkély</span></a>'
        '<a class="listing-card"><span>Szobák</span><span> 2 </span></a>'
    )
    cards = list(P.layout_cards(page, RESULT_LIST_LAYOUTS))
    assert [(n, layout) for n, layout, _ in cards] == [(1, "old"), (2, "new"), (3, "new")]
    old = cards[0][2]
    assert old["property_id__id"] == "7" and old["price"] == "100000Ft" and old["photo_count"] is None
    new = cards[1][2]
    assert new["property_id__id"] == "42?x=y"
    assert new["price"] == "250" + NBSP + "000 Ft/hó".strip() or new["price"] == "250 000 Ft/hó"
    assert new["area_size"] == "41 m²" and new["room_count"] is None and new["photo_count"] is None
    # A label that is the card's last span takes the next span in the document.
    assert new["balcony_size"] == "Szobák"
    last = cards[2][2]
    assert last["property_id__id"] == "" and last["room_count"] == "2" and last["price"] == ""


def test_layout_given_as_data():
    layout = layout_from_dict(
        {"name": "tile", "card_class": "tile", "fields": [
            {"name": "ref", "kind": "attr", "arg": "data-ref"},
            {"name": "title", "kind": "class_text", "arg": "title"},
        ]}
    )
    page = '<li class="tile" data-ref="r1"><h3 class="title"> A <em>B</em></h3></li><li class="tile"></li>'
    cards = list(P.layout_cards(page, (layout,)))
    assert cards == [(1, "tile", {"ref": "r1", "title": "AB"}), (2, "tile", {"ref": None, "title": None})]


def test_search_cards_pairs_loc_and_price():
    block = (
        '<div class="d-flex flex-column justify-content-between h-100">'
        '<div class="d-flex justify-content-start gap-3">'
        '<div class="d-flex flex-column"><span>Alapterület</span><span>41 m²</span></div>'
        '<div class="d-flex flex-column"><span>Szobák</span><span>1</span><span>extra</span></div>'
        '</div></div>'
    )
    page = (
        '<a class="listing-card" href="/1" data-listing-id="1" '
        'data-listings-page--results-listing-listing-value="{&quot;id&quot;:1}">'
        '<div>307' + NBSP + '000' + NBSP + 'Ft/hó</div>'
        '<span class="d-block fs-7 text-gray-900">Second</span>' + block + '</a>'
        '<a class="listing-card"><span class="d-block fw-500 fs-7 text-onyx font-family-secondary">First</span>'
        '<span class="d-block fs-7 text-gray-900">Second</span></a>'
    )
    a, b = list(P.search_cards(page))
    assert a["card_json"] == '{"id":1}' and a["price_text"] == "307 000 Ft/hó"
    assert a["loc_text"] == "Second" and a["has_attr_block"]
    assert a["attr_labels"] == ["Alapterület", "Szobák"] and a["attr_spans"] == [2, 3]
    assert b["loc_text"] == "First" and b["price_text"] == "" and b["href"] is None
    assert b["attr_labels"] == [] and not b["has_attr_block"]


def test_search_page_total_and_cards():
    page = '<h2>11' + NBSP + '222 találat</h2><a class="listing-card x"></a>'
    assert P.search_page(page) == (1, "11 222 találat")
    assert P.search_page(None) == (0, None)


def test_page_links_keep_query_and_order():
    page = '<a href="/12?x=1">a</a><a href="/lista">b</a><a href="/3">c</a><a href="/12?x=1">d</a>'
    assert P.page_links(page) == ["/12?x=1", "/3", "/12?x=1"]


def test_a_later_seller_link_replaces_one_of_the_same_key():
    from rentscope.functions.pages import SELLER_LINK_TEXT, detail_state

    links = "".join(f'<a href="/{n}">{key} {SELLER_LINK_TEXT}</a>' for n, key in enumerate(["Iroda", "Agent", "iroda"]))
    state = detail_state(f"<html><body>{links}</body></html>")
    assert list(zip(state[3], state[4], strict=True)) == [("iroda", "/2"), ("agent", "/1")]
