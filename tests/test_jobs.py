"""Jobs that write: versioned upserts, registrations, quarantines and copies."""

import json
from pathlib import Path

import pytest

from rentscope.catalog import queries
from rentscope.plans import jobs, worklists
from rentscope.plans.drift import SchemaDriftError


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_normalise_to_store_rerun_changes_nothing(spark, small, tmp_path):
    out = str(tmp_path / "tables")
    first = jobs.normalise_to_store(spark, small, out)
    again = jobs.normalise_to_store(spark, small, out)
    for name in first:
        assert first[name] != again[name]
        a = spark.read.parquet(first[name])
        b = spark.read.parquet(again[name])
        assert _rows(a) == _rows(b), name
    prop = spark.read.parquet(first["real_estate"])
    assert _rows(prop) == _rows(queries()["normalise_detail_pages"](spark, small))
    bad = spark.read.parquet(f"{out}/quarantine/detail")
    expected = queries()["detail_quarantine"](spark, small)
    assert sorted(r.event_id for r in bad.collect()) == sorted(r.event_id for r in expected.collect())
    assert "content" in bad.columns


def _has_found(body):
    """A body is usable when it is a JSON object with an integer ``found``."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return False
    return isinstance(doc, dict) and isinstance(doc.get("found"), int) and not isinstance(doc.get("found"), bool)


def test_write_unique_events_keeps_one_copy(spark, small, tmp_path):
    out = str(tmp_path / "events")
    jobs.write_unique_events(spark, small, out)
    written = spark.read.parquet(out)
    raw = spark.read.parquet(f"{small}/page_log.parquet")
    assert written.count() == raw.select("event_id").distinct().count()
    assert written.groupBy("event_id").count().filter("count > 1").count() == 0
    cols = ["event_id", "handler", "run_id", "url", "content", "fetched_at"]
    assert _rows(written.select(*cols)) == _rows(raw.select(*cols).distinct())


def test_check_drift_strict_and_lenient(spark, small):
    names = sorted(r.column_name for r in queries()["schema_drift"](spark, small).collect())
    assert jobs.check_drift(spark, small, strict=False) == names
    if names:
        with pytest.raises(SchemaDriftError) as err:
            jobs.check_drift(spark, small, strict=True)
        assert names[0] in str(err.value)
    else:
        assert jobs.check_drift(spark, small, strict=True) == []


def test_report_run_appends_then_fails_short_volume(spark, small, tmp_path):
    path = str(tmp_path / "metrics")
    report = worklists.run_report(spark, small).first()
    jobs.report_run(spark, small, path, min_links=report.links - 1)
    with pytest.raises(worklists.VolumeError):
        jobs.report_run(spark, small, path, min_links=report.links)
    assert spark.read.parquet(path).count() == 2


def _rows_at(spark, path):
    """Rows of a written table; a table written from no rows has no data files."""
    if not list(Path(path).rglob("*.parquet")):
        return []
    return _rows(spark.read.parquet(path))
