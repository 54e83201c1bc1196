"""Referential integrity of the normalised tables.

The tables are written one after another without a transaction, and a page may
carry a child object whose parent was never saved, so a child row can point at
a parent key that does not exist.  ``fk_orphans`` checks every relation that the
column declarations name (a key or foreign-key column with ``refers_to``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas as S
from rentscope.operators import normalise as N
from rentscope.operators.dedup import latest_per_key
from rentscope.plans.detail_tables import detail_pages
from rentscope.plans.result_lists import record_result_lists
from rentscope.session import checkpointed
from rentscope.sources.tables import COLUMN_SPECS, read_table

FK_COLUMNS = "table_name string, column_name string, refers_to string, child_rows bigint, orphan_rows bigint, orphan_keys bigint"


def declared_relations(spark: SparkSession, base: str) -> list[tuple[str, str, str, str]]:
    """(child table, child column, parent table, parent column) of every declared
    reference.  The column declarations are a small fixed table (one row per
    declared column), so reading them on the driver is bounded."""
    specs = (
        read_table(spark, base, COLUMN_SPECS)
        .filter(F.col("refers_to").isNotNull() & F.col("role").isin("key", "fk"))
        .select("table_name", "column_name", "refers_to")
        .distinct()
        .collect()
    )
    out = []
    for r in sorted(specs):
        parent, _, parent_col = r.refers_to.partition(".")
        out.append((r.table_name, r.column_name, parent, parent_col))
    return out


def orphan_counts(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, label: tuple[str, str, str]
) -> DataFrame:
    """One row: child rows with a non-null reference, those whose value has no
    parent row, and the number of such distinct values.  ``parent`` may repeat a
    key value; only its distinct values are used.

    Child rows are counted per value first (combined map-side), so a value that
    a third of the rows share reaches the join as one row; the parent side is
    the distinct key set.  Values compare as text, so a string reference and a
    bigint key can be checked against each other.
    """
    values = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("v"))
        .agg(F.count("*").alias("n"))
    )
    keys = parent.select(F.col(parent_column).cast("string").alias("v")).distinct()
    marked = values.join(keys.withColumn("found", F.lit(True)), "v", "left")
    table, col, ref = label
    return marked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(F.col("found").isNull(), 1)).cast("bigint").alias("orphan_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(col).alias("column_name"),
        F.lit(ref).alias("refers_to"),
        "child_rows",
        "orphan_rows",
        "orphan_keys",
    )


def _keyed_rows(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Rows of every table before the current row per key is chosen: the ten
    detail tables from one checkpointed parse of the detail pages, the card
    observations from the result-list pages."""
    parsed = checkpointed(detail_pages(spark, base))
    docs = N.valid_documents(parsed)
    rows = {name: build(docs) for name, build in N.ROW_BUILDERS.items()}
    rows["location"] = N.location_rows(parsed)
    rows["real_estate_record"] = record_result_lists(spark, base).withColumn(
        "property_id__id", F.substring_index(F.col("property_id__id").cast("string"), "?", 1)
    )
    return rows


# Observation tables are appended, never upserted: every row of them stays.
APPEND_ONLY = {S.REAL_ESTATE_RECORD.name}


def _current_columns(rows: DataFrame, spec: S.TableSpec, columns: list[str]) -> DataFrame:
    """The named columns of the current table: one row per key.

    Where every column is part of the key, the current rows are just the distinct
    keys; otherwise the latest row per key supplies the values.  An append-only
    table keeps all its rows.
    """
    if spec.name in APPEND_ONLY:
        return rows.select(*columns)
    keyed = rows
    for k in spec.keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    if all(c in spec.keys for c in columns):
        return keyed.select(*spec.keys).distinct()
    return latest_per_key(keyed, spec.keys, N.ORDER, values=[c for c in columns if c not in spec.keys])


def fk_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Per declared reference of the normalised tables, how many child rows point
    at a missing parent.

    Only the key and reference columns of the current tables are built: a child
    with its reference inside the key needs only its distinct keys, a parent only
    its distinct key values.
    """
    relations = [r for r in declared_relations(spark, base) if r[0] in S.TABLES and r[2] in S.TABLES]
    if not relations:
        return spark.createDataFrame([], FK_COLUMNS)
    rows = _keyed_rows(spark, base)
    needed: dict[str, list[str]] = {}
    for t, c, _, _ in relations:
        needed.setdefault(t, [])
        if c not in needed[t]:
            needed[t].append(c)
    children = {t: _current_columns(rows[t], S.TABLES[t], cols) for t, cols in needed.items()}
    parts = []
    for t, c, p, pc in relations:
        parent = rows[p].filter(F.col(pc).isNotNull()).select(pc)
        parts.append(orphan_counts(children[t], c, parent, pc, (t, c, f"{p}.{pc}")))
    return reduce(DataFrame.unionByName, parts)
