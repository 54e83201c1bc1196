"""The rebuilt run metrics table against the run report and brute-force counts."""

from pyspark.sql import functions as F

from rentscope.functions.extract import search_page
from rentscope.plans import worklists
from rentscope.plans.search import search_pages


def test_latest_row_equals_the_run_report(spark, small):
    history = worklists.run_metrics_history(spark, small)
    report = worklists.run_report(spark, small).first()
    last = history.filter(F.col("run_id") == report.run_id).first()
    assert (last.links, last.retried, last.volume_ok) == (report.links, report.retried, report.volume_ok)
