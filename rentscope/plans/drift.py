"""Schema drift: document fields that the property table does not account for.

The listing document's key set is open: the site adds fields.  Keys holding a
non-null value are read from the document as a string map (top level and the
``property`` object), named the way columns are named, and compared with the
declared columns of ``column_specs`` by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import camel_to_snake
from rentscope.functions.extract import json_value_types
from rentscope.plans.detail_tables import detail_pages, listing_documents
from rentscope.schemas import CHILD_DOCUMENT_FIELDS
from rentscope.sources.tables import COLUMN_SPECS, read_table

# Document fields whose column name differs from their snake_case form, at the top
# level and inside ``property`` alike (the property table reads both places).
FIELD_RENAMES = {"type": "offer_type", "seller_id": "seller_id__id", "location_id": "location_id__id"}


class SchemaDriftError(RuntimeError):
    """Raised in strict mode when documents carry undeclared fields."""


def _non_null_keys(m):
    return F.map_keys(F.map_filter(m, lambda k, v: v.isNotNull()))


def drift_fields(spark: SparkSession, base: str) -> DataFrame:
    docs = listing_documents(spark, base).select("event_id", "fetched_at", "listing_json")
    top = F.from_json("listing_json", "map<string,string>")
    prop = F.from_json(top.getItem("property"), "map<string,string>")
    rename = F.create_map(*[x for kv in FIELD_RENAMES.items() for x in map(F.lit, kv)])

    def column_name(k):
        return F.coalesce(rename[camel_to_snake(k)], camel_to_snake(k))

    top_names = F.transform(_non_null_keys(top), column_name)
    prop_names = F.transform(
        F.coalesce(_non_null_keys(prop), F.array().cast("array<string>")), column_name
    )
    fields = docs.select(
        "event_id",
        "fetched_at",
        F.explode(F.array_distinct(F.concat(top_names, prop_names))).alias("column_name"),
    ).filter(~F.col("column_name").isin(*CHILD_DOCUMENT_FIELDS))
    declared = (
        read_table(spark, base, COLUMN_SPECS)
        .filter(F.col("table_name") == "real_estate")
        .select("column_name")
    )
    return (
        fields.dropDuplicates(["event_id", "column_name"])
        .join(declared, "column_name", "left_anti")
        .groupBy("column_name")
        .agg(F.count("*").alias("documents"), F.min("fetched_at").alias("first_seen"))
    )


def check_schema_drift(drift: DataFrame, strict: bool = True) -> list[str]:
    """Names of drifted fields; in strict mode raise when there is any."""
    names = sorted(r.column_name for r in drift.select("column_name").collect())
    if names and strict:
        raise SchemaDriftError("undeclared document fields: " + ", ".join(names))
    return names


def field_type_drift(spark: SparkSession, base: str) -> DataFrame:
    """Places in the listing documents whose values have more than one JSON type, one row per type.

    A typed read turns a value of an unexpected type into null; here it shows, with the number
    of documents that have it and when.  Declared or not, every field counts, at any depth.
    """
    read = detail_pages(spark, base).select("event_id", "fetched_at", json_value_types("listing_json").alias("types"))
    found = read.dropDuplicates(["event_id"]).select("fetched_at", F.inline("types"))
    per_type = found.groupBy("path", "json_type").agg(
        F.count("*").alias("documents"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    return per_type.withColumn("n", F.count("*").over(Window.partitionBy("path"))).filter("n > 1").drop("n")
