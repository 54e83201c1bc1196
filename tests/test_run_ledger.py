"""Finished runs are processed once, whatever calls, failures and restarts come between."""

import pytest

from made_up import SITE
from rentscope.plans import run_ledger
from test_small_tables import card, page, phone_page, search_envelope, ts

START = SITE + "lista/kiado+lakas"


def cards(*ids):
    return search_envelope("".join(card(f"/{i}?pos=1", {"id": i, "rank": 1}) for i in ids))


LISTED = '<div class="listing" data-id="5"><span class="price"> 1 </span></div>'
# Made-up pages: 10 waits from run 1 until it is revealed in run 4; 11 is gone in run 2 before its
# number is seen in run 4, so it never waits; 12 waits from run 2 on.
PAGES = [
    page(1, "search", 1, START, cards(10, 11), 1),
    page(1, "search", 1, START, cards(10, 11), 1),
    page(2, "search", 2, START, cards(11, 12), 2),
    page(3, "search", 2, SITE + "lista/elado+lakas", cards(99), 2),
    page(4, "detail_log", 1, SITE + "10", phone_page("%number%"), 1),
    page(5, "detail_log", 2, SITE + "11?ref=x", phone_page(gone=True), 2),
    page(6, "detail_log", 2, SITE + "12", phone_page("%number%"), 2),
    page(7, "detail_log", 2, SITE + "projekt/abc", phone_page("%number%"), 2),
    page(8, "detail_log", 4, SITE + "10", phone_page("+36 1 555 0100"), 4),
    page(9, "detail_log", 4, SITE + "11", phone_page("%number%"), 4),
    page(10, "result_list", 4, START + "?page=1", LISTED, 4),
    page(11, "search", 5, START, cards(13), 5),
]
EXPECTED = [  # run, cards, details, observations, new urls, waiting
    (1, 2, 1, 0, 2, 1),
    (2, 2, 2, 0, 1, 2),
    (3, 0, 0, 0, 0, 2),
    (4, 0, 2, 1, 0, 1),
]


def runs(finished):
    return [
        {"run_id": r, "started_at": ts(r, 1), "finished_at": None, "status": "done" if r <= finished else "running"}
        for r in range(1, 6)
    ]


def test_no_finished_run(spark, tmp_tables, tmp_path):
    base = tmp_tables(page_log=PAGES, crawl_runs=runs(0))
    assert run_ledger.process_finished_runs(spark, base, str(tmp_path / "out")) == []
    assert run_ledger.processed_runs(spark, base).collect() == []
