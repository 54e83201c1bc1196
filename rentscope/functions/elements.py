"""A reader of page elements for SQL queries, on any table with a column of page sources."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import rentscope
from rentscope.functions.html import parse

# Ship the reader with the tasks themselves, so executors need no install.
cloudpickle.register_pickle_by_value(rentscope)

NAME = "page_elements"


class PageElements:
    """Elements of one tag that carry a class token, in document order, nested ones too."""

    def eval(self, source: str, tag: str, token: str):
        if source is None or tag is None or token is None:
            return
        for number, e in enumerate(parse(source).find_all(tag=tag.lower(), cls=token), start=1):
            yield number, e.text().strip(), e.attrs


def register_page_elements(spark: SparkSession) -> str:
    """Offer the reader to the session's SQL queries; returns its name.

        SELECT p.url, e.* FROM pages p, LATERAL page_elements(p.content, 'span', 'price') e
    """
    reader = F.udtf(PageElements, returnType="element_no int, text string, attributes map<string,string>")
    spark.udtf.register(NAME, reader)
    return NAME
