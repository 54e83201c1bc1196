"""Detail pages → the property table and its nine related tables.

Each query reads the detail pages of the page log, reads the embedded documents
once per page, and keeps per key the row of the latest event by
(fetched_at, event_id); within one document the first element of an array wins.
``write_detail_tables`` upserts all ten into a versioned table store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas as S
from rentscope.operators import normalise as N
from rentscope.operators.dedup import distinct_events, latest_per_key
from rentscope.session import checkpointed
from rentscope.sources.tables import pages


def detail_pages(
    spark: SparkSession, base: str, content_required: bool = True, until: int | None = None
) -> DataFrame:
    """Parsed detail pages, one row per delivered page; with ``until``, only those of
    runs up to that one are read.

    Repeated deliveries are exact copies, and every table keeps the latest row per
    key, so copies cannot change a result; they are not dropped here, which keeps
    the embedded documents out of a shuffle.  Callers that count events drop
    copies on their own small rows.
    """
    raw = pages(spark, base, "detail", content_required=content_required)
    if until is not None:
        raw = raw.filter(F.col("run_id") <= until)
    return N.read_detail_pages(raw)


def listing_documents(spark: SparkSession, base: str, until: int | None = None) -> DataFrame:
    """Valid listing documents, one row per event."""
    return N.valid_documents(detail_pages(spark, base, until=until))


def latest_documents(
    spark: SparkSession, base: str, fields: tuple[str, ...], until: int | None = None
) -> DataFrame:
    """Per listing id, the document of the latest event by (fetched_at, event_id).

    ``doc`` holds only the named ``fields`` (``area`` or ``property.area``), so a long
    description is neither parsed nor shuffled to read a price.
    """
    docs = listing_documents(spark, base, until)
    inner = {}
    for field in fields:
        outer, _, name = field.partition(".")
        inner.setdefault(outer, []).extend([F.col(f"doc.{field}").alias(name)] if name else [])
    kept = [F.struct(*values).alias(outer) if values else F.col(f"doc.{outer}") for outer, values in inner.items()]
    return latest_per_key(
        docs.select("doc_id", "event_id", "run_id", "fetched_at", F.struct(*kept).alias("doc")),
        ["doc_id"],
        ("fetched_at", "event_id"),
    )


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    spec = S.TABLES[name]
    return N.current(N.ROW_BUILDERS[name](listing_documents(spark, base)), spec)


def normalise_detail_pages(spark: SparkSession, base: str) -> DataFrame:
    """The property table: one current row per listing id, 56 declared columns."""
    return _table(spark, base, "real_estate")


def sellers(spark: SparkSession, base: str) -> DataFrame:
    return _table(spark, base, "seller")


def prices(spark: SparkSession, base: str) -> DataFrame:
    return _table(spark, base, "price")


def contacts(spark: SparkSession, base: str) -> DataFrame:
    return _table(spark, base, "contact")


def label_rows(spark: SparkSession, base: str) -> DataFrame:
    return _table(spark, base, "label")


def heating_rows(spark: SparkSession, base: str) -> DataFrame:
    return _table(spark, base, "heating")


def parking_rows(spark: SparkSession, base: str) -> DataFrame:
    return _table(spark, base, "parking")


def utility_costs(spark: SparkSession, base: str) -> DataFrame:
    return _table(spark, base, "utility_cost")


def locations(spark: SparkSession, base: str) -> DataFrame:
    """Location hierarchy elements of every detail page, one current row per id."""
    return N.current(N.location_rows(detail_pages(spark, base)), S.LOCATION)


def detail_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Detail pages that cannot be normalised, with the first failing check."""
    parsed = N.with_listing(detail_pages(spark, base, content_required=False))
    return distinct_events(
        parsed.select("event_id", "url", N.quarantine_reason().alias("reason")).filter(
            F.col("reason").isNotNull()
        )
    )


def all_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The ten tables over one parse of the detail pages.

    The parsed documents are checkpointed (to the session's checkpoint folder)
    so the nine plans that fan out of them do not parse the pages again.
    """
    parsed = checkpointed(detail_pages(spark, base))
    docs = N.valid_documents(parsed)
    out = {name: N.current(build(docs), S.TABLES[name]) for name, build in N.ROW_BUILDERS.items()}
    out["location"] = N.current(N.location_rows(parsed), S.LOCATION)
    return out


def upsert_effect(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """What one run's detail pages do to each upserted table (default: the latest run).

    Per table, the current rows of the run's own pages are set against the table
    as the earlier runs left it: keys the table did not hold are ``inserted``;
    keys it held are ``changed`` when some declared column differs (nulls compare
    equal to nulls) and ``unchanged`` otherwise.  The pages are parsed once and
    checkpointed; each table is one key join between the run's rows and the
    earlier table, sized at run time by AQE.
    """
    from functools import reduce

    from rentscope.sources.tables import crawl_runs

    parsed = checkpointed(detail_pages(spark, base))
    if run_id is None:
        run = crawl_runs(spark, base).agg(F.max("run_id")).scalar()
    else:
        run = F.lit(run_id)
    before_pages = parsed.filter(F.col("run_id") < run)
    run_pages = parsed.filter(F.col("run_id") == run)
    builders = dict(N.ROW_BUILDERS)
    parts = []
    for name in [*builders, "location"]:
        spec = S.TABLES[name]

        def build(p, name=name):
            if name == "location":
                return N.location_rows(p)
            return builders[name](N.valid_documents(p))

        values = [c for c in spec.column_names if c not in spec.keys]
        before = N.current(build(before_pages), spec).select(
            *spec.keys, F.struct(*values).alias("_before")
        )
        incoming = N.current(build(run_pages), spec).select(*spec.keys, F.struct(*values).alias("_new"))
        kind = (
            F.when(F.col("_before").isNull(), "inserted")
            .when(F.col("_new").eqNullSafe(F.col("_before")), "unchanged")
            .otherwise("changed")
        )
        counted = incoming.join(before, list(spec.keys), "left").agg(
            *[F.count_if(kind == k).cast("bigint").alias(k) for k in ("inserted", "changed", "unchanged")]
        )
        parts.append(counted.select(F.lit(name).alias("table_name"), "inserted", "changed", "unchanged"))
    return reduce(DataFrame.unionByName, parts)
