"""Versions of property rows, also where one listing's pages fill several tasks."""

import random

from pyspark.sql import functions as F

from made_up import SITE, detail_page, rental
from rentscope.plans import history
from test_small_tables import page, ts


def test_versions_of_a_listing(spark, tmp_tables):
    a, b = detail_page(rental(1, isActive=True)), detail_page(rental(1, area=60, isActive=1))
    same = detail_page(rental(1, isActive=1))  # the same flag written as a number
    rows = [
        page(5, "detail", 5, SITE + "1", a, 5),  # arrives first, comes fourth
        page(1, "detail", 1, SITE + "1", a, 1),
        page(1, "detail", 1, SITE + "1", a, 1),
        page(2, "detail", 2, SITE + "1", same, 2),
        page(3, "detail", 3, SITE + "1", b, 3),
        page(4, "detail", 3, SITE + "2", detail_page(rental(2)), 3),
        page(6, "detail", 6, SITE + "1", detail_page(None, text="{"), 6),
    ]
    base = tmp_tables(page_log=rows)
    got = [tuple(r)[:-1] + (list(r.changed_columns),) for r in history.listing_versions(spark, base).orderBy("id", "version_no").collect()]
    naive = [(i, n, e, str(f)[:10], str(t)[:10], c) for i, n, e, f, t, c in got]
    assert naive == [
        (1, 1, 1, "2026-09-01", "2026-09-03", []),
        (1, 2, 3, "2026-09-03", "2026-09-05", ["area_size"]),
        (1, 3, 5, "2026-09-05", "None", ["area_size"]),
        (2, 1, 4, "2026-09-03", "None", []),
    ]
    stored = history.listing_history(spark, base).filter("id = 1 and version_no = 2").first()
    assert stored.area_size == 60.0 and stored.is_active == 1.0


def brute_force(rows):
    """Versions of (id, time, event, values) rows, listing by listing."""
    out = []
    for listing in {r[0] for r in rows}:
        found, before = [], None
        for _, time, event, values in sorted({r for r in rows if r[0] == listing}, key=lambda r: (r[1], r[2])):
            if before is None or values != before:
                changed = [] if before is None else [n for n, v, w in zip("ab", values, before) if v != w]
                found.append([listing, len(found) + 1, event, time, None, changed])
            before = values
        for one, following in zip(found, found[1:]):
            one[4] = following[3]
        out += found
    return sorted(out)


def test_versions_equal_brute_force_when_one_listing_fills_several_parts(spark):
    draw = random.Random(5)
    rows = [
        (draw.choice([1, 1, 1, 1, 2, 3]), ts(1 + e // 40, e % 3), e, (draw.choice([None, 1, 2]), draw.choice([None, "x"])))
        for e in range(900)
    ]
    rows += draw.sample(rows, 100)  # repeated deliveries
    df = spark.createDataFrame(rows, "id bigint, fetched_at timestamp, event_id bigint, now struct<a: int, b: string>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert df.repartitionByRange("id", "fetched_at", "event_id").filter("id = 1").select(F.spark_partition_id()).distinct().count() > 3
        got = history.versions(df).drop("now").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = brute_force(rows)
    assert len(got) == len(expected) > 500
    to_text = lambda r: (r[0], r[1], r[2], list(r[5]))
    assert sorted(map(to_text, got)) == sorted(map(to_text, expected))
    times = {(r.id, r.version_no): (r.valid_from, r.valid_to) for r in got}
    assert all((times[i, n][1] == times[i, n + 1][0]) if (i, n + 1) in times else times[i, n][1] is None for i, n in times)
