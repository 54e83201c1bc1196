"""The full history of each listing's property row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope import schemas as S
from rentscope.operators import normalise as N
from rentscope.plans.detail_tables import listing_documents
from rentscope.session import checkpointed

PROPERTY_COLUMNS = [c for c in S.REAL_ESTATE.column_names if c != "id"]


def _carried(rows: DataFrame, forward: bool, **last) -> DataFrame:
    """Per key and part, what the parts before it (or after it) hold: their ``last`` values and,
    going forward, the number of their rows.  One row per part that holds rows of the key."""
    parts = Window.partitionBy("id").orderBy("part" if forward else F.desc("part"))
    found = rows.groupBy("part", "id").agg(F.count("*").alias("size"), *[c.alias(n) for n, c in last.items()])
    earlier = F.sum("size").over(parts.rowsBetween(Window.unboundedPreceding, -1))
    return found.select("part", "id", earlier.alias("earlier"), *[F.lag(n).over(parts).alias(n) for n in last])


def versions(rows: DataFrame) -> DataFrame:
    """Runs of equal rows per listing, one row per run.

    ``rows`` holds ``id``, ``fetched_at``, ``event_id`` and ``now``, a struct of the values to
    compare.  Rows are dealt out in order of (id, fetched_at, event_id), so a listing with very
    many pages is spread over several tasks; what one part needs from its neighbours (their last
    row, the number of versions so far, when the next begins) is one small row per part.
    A repeated delivery equals the row before it and so starts nothing.
    """
    order = ("fetched_at", "event_id")
    # Written once: part numbers must not change when a lost task is run again.
    placed = checkpointed(rows.repartitionByRange("id", *order).withColumn("part", F.spark_partition_id()))
    inside = Window.partitionBy("part", "id").orderBy(*order)
    before = _carried(placed, True, carried=F.max_by("now", F.struct(*order))).drop("earlier")
    starts = checkpointed(
        placed.withColumn("before", F.lag("now").over(inside))
        .join(before, ["part", "id"], "left")
        .withColumn("before", F.coalesce("before", "carried"))
        .filter("before is null or not (before <=> now)")
        .drop("carried")
    )
    earlier = _carried(starts, True).select("part", "id", "earlier")
    later = _carried(starts, False, next_part=F.min("fetched_at")).drop("earlier")
    names = sorted(rows.schema["now"].dataType.names)
    changed = F.array_compact(F.array(*[F.when(~F.col("now")[c].eqNullSafe(F.col("before")[c]), c) for c in names]))
    return (
        starts.withColumns({"n": F.row_number().over(inside), "next": F.lead("fetched_at").over(inside)})
        .join(earlier, ["part", "id"])
        .join(later, ["part", "id"])
        .select(
            "id",
            (F.col("n") + F.coalesce("earlier", F.lit(0))).cast("bigint").alias("version_no"),
            "event_id",
            F.col("fetched_at").alias("valid_from"),
            F.coalesce("next", "next_part").alias("valid_to"),
            F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
            "now",
        )
    )


def listing_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each listing's property row: when it held, what changed, and all its columns."""
    rows = N.property_rows(listing_documents(spark, base))
    rows = rows.select("id", "fetched_at", "event_id", F.struct(*PROPERTY_COLUMNS).alias("now"))
    return versions(rows).select("*", "now.*").drop("now")


def listing_versions(spark: SparkSession, base: str) -> DataFrame:
    """The history without the property columns."""
    return listing_history(spark, base).drop(*PROPERTY_COLUMNS)


def write_listing_history(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the history table with the property columns of each version."""
    listing_history(spark, base).write.mode("overwrite").parquet(out_path)
