"""Where and how long listings were seen, over made-up pages with hand-computed answers."""

import json

from made_up import SITE, detail_page, rental
from rentscope.plans import counts, drift, fetch_runs, search, sightings
from rentscope.plans.detail_tables import detail_quarantine
from test_small_tables import card, page, phone_page, search_envelope, ts

START = SITE + "lista/kiado+lakas"
NBSP = " "


def search_page(event_id, run, *cards, url=START, hour=2):
    return page(event_id, "search", run, url, search_envelope("".join(cards)), run, hour)


def seen(*ids):
    return [card(f"/{i}?pos=1", {"id": i, "rank": 1}) for i in ids]


def test_collection_gaps(spark, tmp_tables):
    registry = [{"url": SITE + u, "handler": "detail_log", "registered_at": ts(1), "last_run_id": None} for u in ("1?ref=a", "2", "3", "4", "x/5", "77")]
    fetches = [
        {"attempt_id": n, "url": SITE + u, "handler": "detail_log", "run_id": 1, "status": s, "error": None, "attempted_at": ts(1)}
        for n, (u, s) in enumerate([("1", 200), ("2", 404), ("3?x=1", 200), ("4", 200), ("5", 200)])
    ]
    log = [
        search_page(1, 1, *seen(1, 2, 3, 4, 5)),
        search_page(1, 1, *seen(1, 2, 3, 4, 5)),
        search_page(2, 1, *seen(6), url=SITE + "lista/elado+lakas"),
        page(3, "detail", 1, SITE + "other", detail_page(rental(1)), 1),
        page(4, "detail", 1, SITE + "4", detail_page(rental(4)), 1),
        page(5, "detail", 1, SITE + "3", detail_page(None, text='{"id": 3} and more'), 1),
        page(6, "detail_log", 1, SITE + "1?a=b", phone_page("+36 1 555 0100"), 1),
        page(7, "detail_log", 1, SITE + "4", phone_page("%number%"), 1),
    ]
    base = tmp_tables(page_log=log, url_registry=registry, fetch_log=fetches)
    assert {r.id: tuple(r)[1:] for r in sightings.collection_gaps(spark, base).collect()} == {
        1: (True, True, True, True, None),
        2: (True, False, False, False, "fetched"),
        3: (True, True, False, False, "normalised"),
        4: (True, True, True, False, "revealed"),
        5: (False, True, False, False, "registered"),
    }


def test_listing_panel(spark, tmp_tables):
    listed = (
        f'<div class="listing" data-id="1?x=2"><i class="price">210{NBSP}000 Ft/hó</i><b class="listing__data--area-size">48 m²</b></div>'
        '<a class="listing-card" href="/1?pos=3"><span class="text-onyx">190 000 Ft/hó</span>'
        "<span>Alapterület</span><span>50 m²</span></a>"
        '<a class="listing-card" href="/new-building"><span class="text-onyx">1 Ft/hó</span></a>'
    )
    area = [("Alapterület", "47,5 m²")]
    odd = card("/2", {"id": 2}, pairs=[("a", "b", "c"), ()], price="from 5 Ft/hó")
    own_price = card("/3", {"id": 3, "price": "77 Ft/hó"})  # the card's JSON names another price
    log = [
        page(1, "result_list", 1, START + "?page=1", listed, 1),
        page(1, "result_list", 1, START + "?page=1", listed, 1),
        page(2, "result_list", 1, SITE + "lista/elado+lakas", listed, 1),
        search_page(3, 1, card("/1", {"id": 1}, pairs=area, price="205 000 Ft/hó"), odd, own_price),
        page(4, "detail", 1, SITE + "1", detail_page(rental(1, 230_000, 49.5)), 1),
        page(5, "detail", 2, SITE + "1", detail_page(dict(rental(1), prices=[None, {"currency": "EUR", "amount": 5}])), 2),
        page(6, "detail", 2, SITE + "4", detail_page(dict(rental(4), type="SALE")), 2),
    ]
    got = {(r.id, r.run_id): tuple(r)[2:] for r in sightings.listing_panel(spark, tmp_tables(page_log=log)).collect()}
    assert got == {
        (1, 1): (4, 190_000, 230_000, 48.0, 50.0),
        (2, 1): (1, None, None, None, None),
        (3, 1): (1, 77, 77, None, None),
        (1, 2): (1, None, None, 50.0, 50.0),
    }


def test_time_on_offer(spark, tmp_tables):
    log = [
        search_page(1, 1, *seen(1, 2, 3, 4)),
        search_page(2, 4, *seen(3)),
        search_page(3, 9, *seen(4)),
        page(4, "detail_log", 3, SITE + "1?a=1", phone_page(gone=True), 3, hour=1),  # one hour short of two days
        page(5, "detail_log", 6, SITE + "1", phone_page(gone=True), 6),
        page(6, "detail_log", 1, SITE + "2", phone_page(gone=True), 1, hour=1),  # before it was seen
        page(7, "detail_log", 6, SITE + "2", phone_page(gone=True), 6),
    ]
    got = [tuple(r) for r in sightings.time_on_offer(spark, tmp_tables(page_log=log)).orderBy("days").collect()]
    # Listing 1 ended after 1 day, 3 was last seen after 3, 2 ended after 5, 4 was last seen after 8.
    assert got == [(1, 4, 1, 0.75), (5, 2, 1, 0.375)]


def test_field_types(spark, tmp_tables):
    documents = [
        {"id": 1, "prices": [{"amount": 1}, {"amount": 2.5}], "a.b": None, "flag": True},
        {"id": 2, "prices": [{"amount": {"value": 1}}, None], "flag": True, "deep": [[1], ["1"]]},
        {"id": 3, "prices": "none", "flag": True},
    ]
    log = [page(n, "detail", n, SITE, detail_page(d), n) for n, d in enumerate(documents, start=1)]
    log += [log[0], page(9, "detail", 9, SITE, detail_page(None, text="[1]"), 9), page(10, "detail", 9, SITE, None, 9)]
    got = drift.field_type_drift(spark, tmp_tables(page_log=log)).collect()
    assert {(r.path, r.json_type): (r.documents, r.first_seen.day, r.last_seen.day) for r in got} == {
        ("prices", "array"): (2, 1, 2),
        ("prices", "string"): (1, 3, 3),
        ("prices[].amount", "number"): (1, 1, 1),
        ("prices[].amount", "object"): (1, 2, 2),
        ("deep[][]", "number"): (1, 2, 2),
        ("deep[][]", "string"): (1, 2, 2),
    }


def test_page_elements_in_sql(spark, tmp_tables):
    source = f'<SPAN class="x text-onyx" HIDDEN>{NBSP}a &amp; <b>b</b><span class="text-onyx"></span></SPAN><span class="Text-onyx">c</span>'
    log = [
        page(1, "detail", 1, SITE, source, 1),
        page(1, "detail", 1, SITE, source, 1),
        page(2, "search", 1, START, json.dumps({"source": source}), 1),
        page(3, "search", 1, START, source, 1),
        page(4, "detail", 1, SITE, None, 1),
    ]
    got = sorted((r.event_id, r.element_no, r.text, r.attributes) for r in fetch_runs.page_elements(spark, tmp_tables(page_log=log)).collect())
    one = [(1, "a & b", {"class": "x text-onyx", "hidden": ""}), (2, "", {"class": "text-onyx"})]
    assert got == [(event, *row) for event in (1, 2) for row in one]
    spark.createDataFrame([("<p class='k'>1</p>",)], "body string").createOrReplaceTempView("other_pages")
    assert spark.sql("SELECT e.text FROM other_pages o, LATERAL page_elements(o.body, 'p', 'k') e").first().text == "1"


def test_text_after_a_json_object_makes_it_invalid(spark, tmp_tables):
    bad = ['{"id": 1}x', '{"id": 1}{"id": 2}', '{"id": 1}]', "{'id': 1}", "[]", ""]
    log = [page(n, "detail", 1, SITE, detail_page(None, text=t), 1) for n, t in enumerate(bad)]
    log.append(page(8, "detail", 1, SITE, detail_page(None, text=' {"id": 1} \n'), 1))
    log.append(page(9, "search", 1, START, search_envelope("".join(seen(1))) + "x", 1))
    answers = [{"event_id": 1, "run_id": 1, "url": SITE + "q", "body": '{"found": 40}x', "fetched_at": ts(1)}]
    base = tmp_tables(page_log=log, count_results=answers)
    assert {r.event_id: r.reason for r in detail_quarantine(spark, base).collect()} == dict.fromkeys(range(6), "bad_json")
    assert [(r.cards, r.valid) for r in search.search_page_validity(spark, base).collect()] == [(0, False)]
    assert counts.page_plan(spark, base).collect() == [] and counts.count_quarantine(spark, base).count() == 1


def test_the_latest_start_page_decides(spark, tmp_tables):
    def start(event_id, day, total):
        return page(event_id, "search", day, START, search_envelope("".join(seen(1)), total=total), day)

    starts = [{"url": START, "collection": "rent", "handler": "search"}]
    base = tmp_tables(page_log=[start(1, 1, "60"), start(2, 2, None)], start_urls=starts)
    assert search.page_plan_follow_on(spark, base).collect() == []
    base = tmp_tables(page_log=[start(1, 1, "60"), start(2, 2, "25")], start_urls=starts)
    assert [r.page for r in search.page_plan_follow_on(spark, base).collect()] == [2]


def test_stale_urls_with_gaps_in_run_ids(spark, tmp_tables):
    runs = [{"run_id": r, "started_at": ts(1), "finished_at": None, "status": "done"} for r in (1, 2, 10)]
    urls = [{"url": f"u{r}", "handler": "detail_log", "registered_at": ts(1), "last_run_id": r} for r in (1, 2, 10)]
    base = tmp_tables(crawl_runs=runs, url_registry=urls)
    assert [r.url for r in fetch_runs.stale_registry_urls(spark, base, k=2).collect()] == ["u1"]
    assert fetch_runs.stale_registry_urls(spark, base, k=4).collect() == []
