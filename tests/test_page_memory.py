"""Page readers take few pages at a time, whatever the session allows for Arrow batches."""

import pytest
from pyspark.sql import functions as F

from rentscope.functions import extract

READERS = {
    "detail_document": lambda df: df.select(extract.detail_document("content")),
    "detail_state": lambda df: df.select(extract.detail_state("content")),
    "search_page": lambda df: df.select(extract.search_page("content")),
    "search_card_ids": lambda df: df.select(extract.search_card_ids("content")),
    "page_link_hrefs": lambda df: df.select(extract.page_link_hrefs("content")),
    "json_value_types": lambda df: df.select(extract.json_value_types("content")),
    "layout_cards": lambda df: extract.layout_cards(df),
    "search_cards": lambda df: extract.search_cards(df, keep=("event_id",), html_col="content"),
}


@pytest.mark.parametrize("name", READERS)
def test_readers_hold_no_arrow_batch_of_pages(spark, name):
    pages = spark.range(3).select(F.col("id").alias("event_id"), F.lit("<html></html>").alias("content"))
    plan = READERS[name](pages)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan
    assert "Arrow" not in plan and "Pandas" not in plan
