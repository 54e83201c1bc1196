"""Spark entry points of the page readers.

Each function takes a DataFrame with a ``content`` (or HTML) column and returns
a DataFrame of small typed rows.  The page source is dropped right after, so no
shuffle ever carries it.  Every reader is a plain Python UDF: Spark hands a worker
a hundred pages at a time, so its memory depends on the size of a page and not on
how many a task reads.  An Arrow batch would hold thousands of whole pages, and
thousands of results beside them.  One-to-one readers return a struct; one-to-many
readers return an array, which becomes rows beside the caller's key columns.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import rentscope
from rentscope.functions import pages as P
from rentscope.functions.json_types import value_types
from rentscope.functions.layouts import RESULT_LIST_LAYOUTS, CardLayout

# Ship the page readers with the tasks themselves, so executors need no install.
cloudpickle.register_pickle_by_value(rentscope)

DETAIL_DOC_TYPE = T.StructType(
    [
        T.StructField("has_element", T.BooleanType()),
        T.StructField("listing_json", T.StringType()),
        T.StructField("hierarchy_json", T.StringType()),
        T.StructField("error_image", T.BooleanType()),
    ]
)

DETAIL_STATE_TYPE = T.StructType(
    [
        T.StructField("number_present", T.BooleanType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("listing_gone", T.BooleanType()),
        T.StructField("link_keys", T.ArrayType(T.StringType())),
        T.StructField("link_hrefs", T.ArrayType(T.StringType())),
        T.StructField("hero_present", T.BooleanType()),
        T.StructField("seller_main", T.StringType()),
        T.StructField("seller_sub", T.StringType()),
    ]
)

SEARCH_PAGE_TYPE = T.StructType(
    [T.StructField("cards", T.IntegerType()), T.StructField("total_text", T.StringType())]
)

SEARCH_CARD_FIELDS = [
    T.StructField("card_no", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("listing_id_attr", T.StringType()),
    T.StructField("card_json", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("loc_text", T.StringType()),
    T.StructField("area_text", T.StringType()),
    T.StructField("has_attr_block", T.BooleanType()),
    T.StructField("attr_labels", T.ArrayType(T.StringType())),
    T.StructField("attr_values", T.ArrayType(T.StringType())),
    T.StructField("attr_spans", T.ArrayType(T.IntegerType())),
]


PAGE_TASKS = "spark.rentscope.pageTasks"


def spread(df: DataFrame) -> DataFrame:
    """Pages as the scan splits them, or dealt out to a set number of tasks.

    Page source is not shuffled unless the session sets ``spark.rentscope.pageTasks``.
    That helps where a log is one file with one row group, which Spark cannot split:
    its pages are then dealt to that many tasks.  Streams are left as they are.
    """
    tasks = df.sparkSession.conf.get(PAGE_TASKS, None)
    return df if df.isStreaming or not tasks else df.repartition(int(tasks))


def _reader(read, returns: T.DataType):
    """``read`` as a Spark function that is evaluated exactly once per row.

    Page readers are pure, but to Catalyst a deterministic UDF is a free
    expression: a filter on its output is pushed below the exchange that spreads
    pages over the cores and the reader then runs twice, once in the scan task and
    once after the spread.  Marked nondeterministic, it stays where it is written.
    """
    return F.udf(read, returns, useArrow=False).asNondeterministic()


detail_document = _reader(P.detail_document, DETAIL_DOC_TYPE)
detail_state = _reader(P.detail_state, DETAIL_STATE_TYPE)
search_page = _reader(P.search_page, SEARCH_PAGE_TYPE)
search_card_ids = _reader(P.search_card_ids, T.ArrayType(T.StringType()))
page_link_hrefs = _reader(P.page_links, T.ArrayType(T.StringType()))

json_value_types = F.udf(
    value_types,
    T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("json_type", T.StringType())])),
    useArrow=False,
)


def _card_rows(df: DataFrame, keep: tuple[str, ...], source: str, read, fields: list[T.StructField]) -> DataFrame:
    """One row per card that ``read`` finds in a page: the ``keep`` columns, then ``fields``."""
    cards = _reader(read, T.ArrayType(T.StructType(fields)))
    pages = spread(df.select(*keep, source))
    return pages.select(*keep, cards(source).alias("_cards")).select(*keep, F.inline("_cards"))


def layout_cards(
    df: DataFrame,
    layouts: tuple[CardLayout, ...] = RESULT_LIST_LAYOUTS,
    keep: tuple[str, ...] = ("event_id",),
    content_col: str = "content",
) -> DataFrame:
    """One row per card: ``keep`` columns, ``card_no``, ``layout`` and every field
    named by any layout (string, null where the layout has no such field)."""
    field_names: list[str] = []
    for layout in layouts:
        for name in layout.field_names:
            if name not in field_names:
                field_names.append(name)
    fields = [T.StructField("card_no", T.IntegerType()), T.StructField("layout", T.StringType())]
    fields += [T.StructField(n, T.StringType()) for n in field_names]

    def read(content):
        return [
            (card_no, layout_name, *[values.get(n) for n in field_names])
            for card_no, layout_name, values in P.layout_cards(content, layouts)
        ]

    return _card_rows(df, keep, content_col, read, fields)


def search_cards(df: DataFrame, keep: tuple[str, ...], html_col: str = "html") -> DataFrame:
    """One row per listing card of a search page, with ``keep`` columns carried."""
    names = [f.name for f in SEARCH_CARD_FIELDS]

    def read(html):
        return [tuple(card[n] for n in names) for card in P.search_cards(html)]

    return _card_rows(df, keep, html_col, read, SEARCH_CARD_FIELDS)


def struct_fields(c: Column, struct_type: T.StructType) -> list[Column]:
    return [c.getField(f.name).alias(f.name) for f in struct_type.fields]
