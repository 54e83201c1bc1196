"""Fetch attempts, runs, saved pages and sightings on small made-up tables with answers worked out by hand."""

import datetime as dt

import pytest

from made_up import SITE
from rentscope.plans import fetch_runs, jobs, search
from test_small_tables import RUNS, card, page, phone_page, search_envelope, ts

GONE = '<html><body><img src="https://flats.example/images/error-404.svg"></body></html>'


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _utc(when):
    return when.replace(tzinfo=None)


def _attempt(number, url, run_id, status, error=None, hour=2):
    return {"attempt_id": number, "url": url, "handler": "detail", "run_id": run_id, "status": status, "error": error, "attempted_at": ts(run_id, hour)}


@pytest.fixture()
def fetched(tmp_tables):
    attempts = [
        _attempt(1, "a", 1, 500, "first"),
        _attempt(2, "a", 1, 404, "second"),  # same time as the first: the larger id is the last
        _attempt(3, "b", 1, 500, "failed"),
        _attempt(4, "b", 1, 200, hour=3),
        _attempt(5, "b", 2, None, "late", hour=4),
        _attempt(6, "b", 2, 429, "early"),
        _attempt(7, "c", 3, 200),
    ]
    known = [("a", ts(1, 0), None), ("b", ts(1, 5), 1), ("c", ts(2, 6), 3), ("c", ts(3, 0), 2), ("d", ts(3, 5), None)]
    return tmp_tables(
        fetch_log=[*attempts, dict(attempts[0])],
        crawl_runs=RUNS,
        url_registry=[{"url": u, "handler": "detail_log", "registered_at": t, "last_run_id": r} for u, t, r in known],
    )


def test_outcomes_of_fetch_attempts(spark, fetched):
    found = {r.attempt_id: r.outcome for r in fetch_runs.fetch_outcomes(spark, fetched).collect()}
    assert found == {1: "broken", 2: "gone", 3: "broken", 4: "ok", 5: "broken", 6: "broken", 7: "ok"}
    assert _rows(fetch_runs.failing_urls(spark, fetched)) == [(1, "a", 2, True, "second"), (2, "b", 2, False, "late")]


def test_share_of_registered_urls_fetched(spark, fetched):
    # The open run counts for three hours from its start: "d" was registered later.
    assert _rows(fetch_runs.crawl_coverage(spark, fetched)) == [
        (1, "done", 2, 1, 0.5),
        (2, "done", 2, 0, 0.0),
        (3, "running", 3, 1, 1 / 3),
    ]


def test_urls_not_visited_lately(spark, fetched):
    found = _rows(fetch_runs.stale_registry_urls(spark, fetched, k=2))
    assert found == [("a", None, True), ("b", 1, False), ("d", None, True)]


@pytest.fixture()
def saved(tmp_tables):
    start = "https://flats.example/lista/kiado"
    cards = card("/7", {"id": 7, "rank": 4}) + card("/7", {"id": 7, "rank": 2}) + card("/8", {"id": 8}) + card("/x", {"id": "x", "rank": 1})
    rows = [
        page(1, "search", 1, start, search_envelope(cards), 1),
        page(2, "search", 2, start, search_envelope(card("/7", {"id": 7, "rank": 9})), 2, 6),
        page(3, "search", 2, start, None, 2, 7),
        page(4, "search", 3, start, search_envelope(""), 3),
        page(5, "search", 9, start + "?page=2", search_envelope(""), 3),
        page(6, "search", 2, "https://flats.example/lista/elado", search_envelope(cards), 2, 0),
        page(7, "detail_log", 2, SITE + "7", GONE, 2, 3),
        page(8, "detail_log", 3, SITE + "7", GONE, 3, 3),
        page(9, "detail", 1, SITE + "7?ref=x", phone_page(), 1),
        page(10, "detail", 2, SITE + "7", GONE, 2),
        page(11, "detail", 1, SITE + "8", GONE, 1),
        page(12, "detail", 2, SITE + "8", phone_page(), 2),
        page(13, "detail", 2, SITE + "projekt/b", GONE, 2),
        page(14, "detail_log", 3, SITE + "9", phone_page(links=[("Iroda", "/a"), ("iroda", "/b"), ("Anna", "/c")]), 3),
        page(15, "detail_log", 3, SITE + "9", phone_page(links=[("Iroda", "/a")]), 3, 4),
    ]
    return tmp_tables(page_log=[*rows, dict(rows[0])], crawl_runs=RUNS)


def test_pages_of_each_run(spark, saved):
    counts = {tuple(r)[:2]: tuple(r)[2:] for r in fetch_runs.run_page_counts(spark, saved).collect()}
    assert counts[1, "search"] == ("done", 1, 0, 1, _utc(ts(1)), _utc(ts(1)))
    assert counts[2, "search"] == ("done", 3, 1, 0, _utc(ts(2, 0)), _utc(ts(2, 7)))
    assert counts[9, "search"] == (None, 1, 0, 0, _utc(ts(3)), _utc(ts(3)))
    problems = {r.event_id: r.problem for r in fetch_runs.out_of_window_events(spark, saved).collect()}
    assert problems == {2: "late", 3: "late", 5: "unknown_run", 6: "early"}
    assert {r.event_id for r in fetch_runs.last_n_runs(spark, saved).collect()} == {2, 3, 6}
    assert {r.event_id for r in fetch_runs.last_n_runs(spark, saved, n=2).collect()} == {1, 2, 3, 6}


def test_current_run_is_the_largest_whatever_its_status(spark, tmp_tables):
    rows = [page(1, "search", 2, "u", None, 2), page(2, "search", 3, "u", None, 3), page(3, "detail", 3, "u", None, 3)]
    base = tmp_tables(page_log=[*rows, dict(rows[1])], crawl_runs=RUNS)
    assert [r.event_id for r in fetch_runs.current_run_pages(spark, base).collect()] == [2]


def test_first_and_latest_saved_page(spark, saved, tmp_path):
    start = "https://flats.example/lista/kiado"
    copy = tmp_path / "copy"
    copy.mkdir()
    jobs.write_unique_events(spark, saved, str(copy / "page_log.parquet"))
    for base in (saved, str(copy)):
        latest = {(r.handler, r.url): r.event_id for r in fetch_runs.latest_page_per_url(spark, base).collect()}
        first = {(r.handler, r.url): r.event_id for r in fetch_runs.first_page_per_url(spark, base).collect()}
        assert (first["search", start], latest["search", start]) == (1, 4)
        assert (first["detail_log", SITE + "7"], latest["detail_log", SITE + "7"]) == (7, 8)
        assert (first["detail", SITE + "7"], latest["detail", SITE + "7"]) == (10, 10)
        assert len(first) == len(latest) == 9
    plan = fetch_runs.latest_page_per_url(spark, str(copy))._jdf.queryExecution().executedPlan().toString()
    assert "content:string" not in plan.replace("has_content", "")


def test_sightings_in_search_results(spark, saved):
    assert _rows(search.search_rank_stats(spark, saved)) == [(7, 1, 2, 4, 2), (7, 2, 9, 9, 1)]
    found = {r.id: tuple(r)[1:] for r in search.listing_lifetime(spark, saved).collect()}
    assert found == {
        7: (_utc(ts(1)), _utc(ts(2, 6)), 3, _utc(ts(2, 3))),
        8: (_utc(ts(1)), _utc(ts(1)), 1, None),
    }
