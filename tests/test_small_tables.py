"""Queries over small made-up tables with hand-computed answers.

All pages, ids, names and phone numbers below are invented for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from rentscope.plans import counts, search, worklists

NBSP = " "
UTC = dt.timezone.utc


def ts(day, hour=2):
    return dt.datetime(2026, 9, day, hour, 0, tzinfo=UTC)


RUNS = [
    {"run_id": 1, "started_at": ts(1, 1), "finished_at": ts(1, 5), "status": "done"},
    {"run_id": 2, "started_at": ts(2, 1), "finished_at": ts(2, 5), "status": "done"},
    {"run_id": 3, "started_at": ts(3, 1), "finished_at": None, "status": "running"},
]


def page(event_id, handler, run_id, url, content, day, hour=2):
    return {
        "event_id": event_id,
        "handler": handler,
        "run_id": run_id,
        "url": url,
        "content": content,
        "fetched_at": ts(day, hour),
    }


def phone_page(text=None, gone=False, links=()):
    body = ""
    if text is not None:
        body += f'<div id="hero-contact"><span class="fs-6">Seller</span><div class="contact-phone-number">{text}</div></div>'
    if gone:
        body += '<img src="https://flats.example/images/error-404.svg">'
    for word, href in links:
        body += f'<a href="{href}">{word} összes hirdetése</a>'
    return f"<html><body><main>{body}</main></body></html>"


def detail_log_table():
    u = "https://flats.example/"
    rows = [
        page(1, "detail_log", 2, u + "10", phone_page("%number%"), 2),
        page(1, "detail_log", 2, u + "10", phone_page("%number%"), 2),  # repeated delivery
        page(2, "detail_log", 2, u + "11?ref=x", phone_page("%number%"), 2),
        page(3, "detail_log", 2, u + "11", phone_page("+36 1 111 1111"), 2, 3),
        page(4, "detail_log", 2, u + "12", phone_page("%number%", gone=True), 2),
        page(5, "detail_log", 2, u + "13", phone_page(), 2),
        page(6, "detail_log", 1, u + "14", phone_page("%number%"), 1),
        page(7, "detail_log", 3, u + "14", phone_page("+36 1 222 2222"), 3),
        page(8, "detail_log", 2, u + "projekt/abc", phone_page("%number%"), 2),
        page(9, "detail_log", 2, u + "15", None, 2),
        page(10, "detail_log", 2, u + "16", phone_page(links=[("Hirdető", "/a"), ("hirdető", "/b"), ("Iroda", "/c")]), 2),
    ]
    return rows


def count_rows():
    u = "https://flats.example/_filter/count-results/"
    rows = [
        (1, 1, u + "q0", '{"found": 0}', 1),
        (2, 1, u + "q39", '{"found": 39}', 1),
        (3, 1, u + "q40", '{"found": 40}', 1),
        (4, 1, u + "q41", '{"found": 41}', 1),
        (5, 2, u + "q41", '{"found": 1}', 2),  # the latest answer decides
        (6, 2, u + "bad", None, 2),
        (7, 2, u + "bad", '{"error": "x"}', 2),
        (8, 2, u + "bad", '{"found": 2', 2),
        (9, 2, u + "txt", '{"found": "12"}', 2),
    ]
    return [
        {"event_id": e, "run_id": r, "url": url, "body": b, "fetched_at": ts(d)} for e, r, url, b, d in rows
    ]


def test_page_plan_edges(spark, tmp_tables):
    base = tmp_tables(count_results=count_rows())
    got = sorted((r.query, r.page) for r in counts.page_plan(spark, base).collect())
    assert got == [("q39", 1), ("q39", 2), ("q40", 1), ("q40", 2), ("q41", 1)]
    urls = {r.url for r in counts.page_plan(spark, base).collect()}
    assert "https://flats.example/lista/q40?page=2" in urls
    history = {(r.query, r.run_id): r.previous_found for r in counts.count_query_history(spark, base).collect()}
    assert history[("q41", 2)] == 41 and history[("q41", 1)] is None
    assert {r.event_id for r in counts.count_quarantine(spark, base).collect()} == {6, 7, 8, 9}


def search_envelope(cards_html, total=None):
    head = f"<h2>{total} találat</h2>" if total else ""
    return json.dumps({"source": f"<html><body>{head}<div class='results'>{cards_html}</div></body></html>"})


def card(href, listing, pairs=(), loc_class="d-block fs-7 text-gray-900", price="250 000 Ft/hó"):
    attr = json.dumps(listing).replace('"', "&quot;")
    block = "".join(
        '<div class="d-flex flex-column">' + "".join(f"<span>{s}</span>" for s in spans) + "</div>"
        for spans in pairs
    )
    return (
        f'<a class="listing-card card-link" href="{href}" data-listing-id="{listing.get("id", "")}" '
        f'data-listings-page--results-listing-listing-value="{attr}"><div>{price}</div>'
        f'<span class="{loc_class}">Town</span>'
        '<div class="d-flex flex-column justify-content-between h-100">'
        f'<div class="d-flex justify-content-start gap-3">{block}</div></div></a>'
    )


def search_table():
    start = "https://flats.example/lista/kiado+lakas"
    good = card(
        "/101?pos=1",
        {"id": 101, "rank": 1, "clusterId": 7, "city": None, "seller": {"id": 9, "websiteUrl": "https://s.example"}},
        pairs=[("Alapterület", "41 m²"), ("Szobák", "2")],
        price="307" + NBSP + "000" + NBSP + "Ft/hó",
    )
    no_id = card("/102", {"rank": 2, "seller": {"id": 99}}, pairs=[("Erkély", "3 m²")])
    bad = card("/103", {"id": 103, "rank": 3}, pairs=[("Szobák", "1", "x")])
    return [
        page(1, "search", 2, start + "?page=3", search_envelope(good + no_id + bad), 2),
        page(1, "search", 2, start + "?page=3", search_envelope(good + no_id + bad), 2),
        page(2, "search", 2, start + "?page=2&ref=x", search_envelope(good), 2),
        page(3, "search", 2, "https://flats.example/lista/elado+lakas", search_envelope(good), 2),
        page(4, "search", 2, start, search_envelope(good, total="1" + NBSP + "000"), 2),
        page(5, "search", 1, start, search_envelope(good, total="40"), 1),
        page(6, "search", 2, start + "?page=9", "not json", 2),
    ]


def test_search_results_merge_and_quarantine(spark, tmp_tables):
    base = tmp_tables(page_log=search_table(), crawl_runs=RUNS)
    rows, bad = search.search_results(spark, base)
    got = sorted((r.id, r.page_no, r.rank, r.city, r.vendor_url, r.alapterulet, r.erkely) for r in rows.collect())
    assert got == [
        (99, 3, 2, None, None, None, "3 m²"),
        (101, 1, 1, None, "https://s.example", "41 m²", None),
        (101, 1, 1, None, "https://s.example", "41 m²", None),
        (101, 3, 1, None, "https://s.example", "41 m²", None),
    ]
    first = [r for r in rows.collect() if r.page_no == 3 and r.id == 101][0]
    assert first.price == "307 000 Ft/hó" and first.loc == "Town" and first.collection_week == "2026-08-31"
    assert [r.card_no for r in bad.collect()] == [3]


def test_search_card_with_truncated_json_is_quarantined(spark, tmp_tables):
    start = "https://flats.example/lista/kiado+lakas"
    good = card("/201", {"id": 201, "rank": 1}, pairs=[("Szobák", "2")])
    # Made up for the test: the second card's JSON attribute is cut off on purpose.
    cut = card("/202", {"id": 202, "rank": 2}, pairs=[("Szobák", "3")]).replace("rank&quot;: 2}", "rank&quot;: ")
    base = tmp_tables(page_log=[page(1, "search", 2, start, search_envelope(good + cut), 2)], crawl_runs=RUNS)
    rows, bad = search.search_results(spark, base)
    assert [(r.id, r.szobak) for r in rows.collect()] == [(201, "2")]
    assert [(r.card_no, r.reason) for r in bad.collect()] == [(2, "card_json")]


def test_start_pages_totals_and_follow_on(spark, tmp_tables):
    rows = search_table() + [
        {"url": u, "collection": c, "handler": h}
        for u, c, h in []
    ]
    base = tmp_tables(
        page_log=rows,
        start_urls=[
            {"url": "https://flats.example/lista/kiado+lakas", "collection": "rent", "handler": "search"},
            {"url": "https://flats.example/lista/elado+lakas", "collection": "sale", "handler": "search"},
        ],
    )
    totals = {r.event_id: r.total for r in search.search_total_counts(spark, base).collect()}
    assert totals == {3: None, 4: 1000, 5: 40}
    plan = search.page_plan_follow_on(spark, base).collect()
    assert {r.page for r in plan} == set(range(2, 52))
    assert all(r.page_url == f"{r.url}?page={r.page}" for r in plan)
    validity = {r.event_id: (r.cards, r.valid) for r in search.search_page_validity(spark, base).collect()}
    assert validity[1] == (3, True) and validity[6] == (0, False)


def test_card_attribute_census(spark, tmp_tables):
    base = tmp_tables(page_log=search_table(), crawl_runs=RUNS)
    got = {r.label: (r.cards, r.bad_pairs) for r in search.card_attribute_census(spark, base).collect()}
    assert got == {"Alapterület": (4, 0), "Szobák": (5, 1), "Erkély": (1, 0)}


def test_upsert_replaces_equal_keys(spark):
    from rentscope.operators.upsert import upsert

    old = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    new = spark.createDataFrame([(2, "B"), (3, "c")], "id bigint, v string")
    once = upsert(old, new, ["id"])
    twice = upsert(once, new, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_latest_per_key_survives_a_hot_key(spark):
    from rentscope.operators.dedup import latest_per_key

    rows = [(1, i, i % 7) for i in range(3000)] + [(2, 5, 1), (2, 4, 9)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint").repartition(8)
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ("t",), values=["t", "v"]).collect()}
    assert got == {1: (2999, 2999 % 7), 2: (5, 1)}
    assert df.groupBy("k").agg(F.max("t")).count() == 2


def test_recollection_loop_keeps_a_listing_waiting_until_a_visit_settles_it(spark, tmp_tables):
    u = "https://flats.example/"
    start = u + "lista/kiado+lakas"
    runs = [
        {"run_id": r, "started_at": ts(r, 1), "finished_at": ts(r, 5), "status": "done"} for r in (1, 3, 4, 5)
    ]
    # Made-up pages: 10 hides its number, then shows it; 20 is new in run 1 and visited in run 5 only;
    # 30 was registered before run 1, 40 only after it.
    found = [card(f"/{i}?pos=1", {"id": i, "rank": 1}) for i in (20, 30, 40)]
    rows = [
        page(1, "detail_log", 1, u + "10", phone_page("%number%"), 1),
        page(2, "search", 1, start, search_envelope("".join(found)), 1),
        page(3, "detail_log", 3, u + "10", phone_page("+36 1 333 3333"), 3),
        page(4, "detail_log", 5, u + "20", phone_page("+36 1 333 3334"), 5),
        page(5, "detail_log", 5, u + "40", phone_page("%number%"), 5),
    ]
    registry = [
        {"url": u + "30", "handler": "detail_log", "registered_at": ts(1, 0), "last_run_id": None},
        {"url": u + "40", "handler": "detail_log", "registered_at": ts(1, 2), "last_run_id": None},
    ]
    base = tmp_tables(page_log=rows, crawl_runs=runs, url_registry=registry)
    out = [tuple(r) for r in worklists.recollection_loop(spark, base).orderBy("run_id").collect()]
    assert out == [  # run, worklist, fetched, resolved, retries, new links, waiting
        (1, 0, 0, 0, 1, 2, 3),
        (3, 3, 1, 1, 0, 0, 2),
        (4, 2, 0, 0, 0, 0, 2),
        (5, 2, 2, 1, 0, 0, 1),
    ]
