"""What a run's detail pages do to each table, against a brute-force comparison
of the tables built from the earlier runs' pages and from the run's own pages."""

import math

import pyarrow.compute as pc
import pyarrow.parquet as pq

from rentscope import schemas as S
from rentscope.catalog import queries
from rentscope.plans.detail_tables import upsert_effect

TABLE_QUERIES = {
    "real_estate": "normalise_detail_pages",
    "seller": "sellers",
    "location": "locations",
    "contact": "contacts",
    "price": "prices",
    "utility_cost": "utility_costs",
    "heating": "heating_rows",
    "parking": "parking_rows",
    "label": "label_rows",
}


def _value(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def _table(spark, base, name):
    spec = S.TABLES[name]
    values = [c for c in spec.column_names if c not in spec.keys]
    return {
        tuple(r[k] for k in spec.keys): tuple(_value(r[c]) for c in values)
        for r in queries()[TABLE_QUERIES[name]](spark, base).collect()
    }


def test_upsert_effect_equals_brute_force(spark, data_dir, tmp_path):
    base = str(data_dir / "sf0.01")
    log = pq.read_table(f"{base}/page_log.parquet")
    run = max(pq.read_table(f"{base}/crawl_runs.parquet").column("run_id").to_pylist())
    folders = {}
    for part, keep in (("before", pc.less(log["run_id"], run)), ("run", pc.equal(log["run_id"], run))):
        folder = tmp_path / part
        folder.mkdir()
        pq.write_table(log.filter(keep), folder / "page_log.parquet")
        folders[part] = str(folder)
    expected = {}
    for name in TABLE_QUERIES:
        before = _table(spark, folders["before"], name)
        incoming = _table(spark, folders["run"], name)
        inserted = sum(k not in before for k in incoming)
        unchanged = sum(k in before and before[k] == v for k, v in incoming.items())
        expected[name] = (inserted, len(incoming) - inserted - unchanged, unchanged)
    got = {r.table_name: (r.inserted, r.changed, r.unchanged) for r in upsert_effect(spark, base).collect()}
    assert got == expected
    assert sum(sum(v) for v in got.values()) > 0
