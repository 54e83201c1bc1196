"""Foreign keys without a parent, against a brute-force count over the current tables.

The listing documents and the column declarations in the made-up case are
invented for the test.
"""

import datetime as dt
import html
import json
from rentscope.plans.detail_tables import all_tables
from rentscope.plans.integrity import fk_orphans


def _result(df):
    return {
        (r.table_name, r.column_name, r.refers_to): (r.child_rows, r.orphan_rows, r.orphan_keys)
        for r in df.collect()
    }


def _detail(event_id, listing, day):
    attr = html.escape(json.dumps(listing), quote=True)
    content = f'<html><body><div id="listing" data-listing="{attr}"></div></body></html>'
    return {
        "event_id": event_id,
        "handler": "detail",
        "run_id": day,
        "url": f"https://flats.example/{listing['id']}",
        "content": content,
        "fetched_at": dt.datetime(2026, 9, day, 2, tzinfo=dt.timezone.utc),
    }


def test_fk_orphans_counts_a_missing_parent(spark, tmp_tables):
    # Listing 1 names seller 7 whose seller object has no id; listing 2 moves to
    # seller 8 on its later page, so only the later seller counts.
    pages = [
        _detail(1, {"id": 1, "type": "RENT", "sellerId": 7, "seller": {"name": "A"}}, 1),
        _detail(2, {"id": 2, "type": "RENT", "sellerId": 9, "seller": {"id": 9}}, 1),
        _detail(3, {"id": 2, "type": "RENT", "sellerId": 8, "seller": {"id": 8}}, 2),
        _detail(4, {"id": 3, "type": "RENT", "sellerId": 8, "seller": {"id": 8}}, 2),
    ]
    specs = [
        {"table_name": "seller", "column_name": "id", "data_type": "bigint", "role": "key", "position": 1, "refers_to": None},
        {"table_name": "real_estate", "column_name": "id", "data_type": "bigint", "role": "key", "position": 1, "refers_to": None},
        {"table_name": "real_estate", "column_name": "seller_id__id", "data_type": "bigint", "role": "fk", "position": 4, "refers_to": "seller.id"},
    ]
    base = tmp_tables(page_log=pages, column_specs=specs)
    out = _result(fk_orphans(spark, base))
    assert out == {("real_estate", "seller_id__id", "seller.id"): (3, 1, 1)}
