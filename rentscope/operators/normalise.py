"""Nested listing documents → the ten declared tables.

A detail page embeds two JSON documents as attributes of the element with id
``listing``: the listing itself (``data-listing``) and its location hierarchy
(``data-location-hierarchy``).  The only Python step is reading those two
attributes off the page; parsing (``from_json`` with a fixed schema, so the
optimizer prunes unused fields), flattening, typing and choosing the current row
per key are DataFrame expressions.

Every row builder returns the table's columns plus the ordering columns
``fetched_at``, ``event_id`` and ``pos`` (position inside the document), and
``current`` keeps per key the row of the latest event, the first element within
one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope import schemas as S
from rentscope.functions.columns import flag_text, flag_text_to_double, flag_to_double, json_object, strict_flag
from rentscope.functions.extract import DETAIL_DOC_TYPE, detail_document, spread, struct_fields
from rentscope.operators.dedup import latest_per_key

ORDER = ("fetched_at", "event_id", "neg_pos")


def snake_to_camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


# Top-level fields with a fixed meaning; every other declared property column may
# sit at the top level or inside ``property`` (the object wins when both exist).
_SPECIAL = {"id", "offer_type", "type", "minimum_rental_period_month"}
_FK_FIELDS = {"cluster_id": "clusterId", "location_id__id": "locationId", "seller_id__id": "sellerId"}
_ATTRIBUTE_COLUMNS = [
    c for c in S.REAL_ESTATE.column_names if c not in _SPECIAL and c not in _FK_FIELDS
] + ["minimum_rental_period_month", "type"]

_INTERVAL = "struct<y: double, m: double, d: double>"
_FLAG = "string"

LISTING_SCHEMA = ", ".join(
    [
        "id bigint",
        "type string",
        "clusterId bigint",
        "sellerId bigint",
        "locationId bigint",
    ]
    + [f"`{snake_to_camel(c)}` string" for c in _ATTRIBUTE_COLUMNS if c not in ("type",)]
    + [
        "property struct<"
        + ", ".join(f"`{snake_to_camel(c)}`: string" for c in _ATTRIBUTE_COLUMNS)
        + ", clusterId: bigint, sellerId: bigint, locationId: bigint>",
        "seller struct<id: bigint, name: string, websiteUrl: string, "
        f"hideContactForm: {_FLAG}, realtorsProhibited: {_FLAG}, office: struct<name: string>>",
        "labels array<struct<name: string, slug: string>>",
        "heatingTypes array<string>",
        f"prices array<struct<currency: string, amount: bigint, interval: {_INTERVAL}>>",
        "parking struct<type: string, condition: string, "
        f"price: struct<amount: double, currency: string, interval: {_INTERVAL}>>",
        f"utilityCosts struct<currency: string, amount: bigint, interval: {_INTERVAL}>",
        "contactPhoneNumbers struct<numbers: array<string>>",
    ]
)

LOCATION_SCHEMA = (
    "locations array<struct<id: bigint, type: string, name: string, namePostfix: string, "
    "slug: string, coordinates: string, bounds: string, urlPart: string, parentId: string, "
    "isOfficeBuilding: string, usableInAd: string, polygon: string, inflectionFrom: string, "
    "inflectionAt: string, zipCode: string>>"
)


# ------------------------------------------------------------------- documents


def read_detail_pages(pages: DataFrame) -> DataFrame:
    """Detail pages → (event_id, run_id, url, fetched_at, has_element, listing_json,
    hierarchy_json, error_image, content_null).  The page source is dropped here."""
    doc = detail_document(F.col("content"))
    return spread(pages).select(
        "event_id",
        "run_id",
        "url",
        "fetched_at",
        F.col("content").isNull().alias("content_null"),
        doc.alias("_d"),
    ).select("*", *struct_fields(F.col("_d"), DETAIL_DOC_TYPE)).drop("_d")


def with_listing(parsed: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed listing), ``is_object`` and ``doc_id``."""
    return parsed.withColumn(
        "is_object", json_object(F.col("listing_json")).isNotNull()
    ).withColumn("doc", F.from_json("listing_json", LISTING_SCHEMA)).withColumn(
        "doc_id", F.col("doc.id")
    )


def quarantine_reason() -> Column:
    """First failing check of a detail page, null when it can be normalised."""
    return (
        F.when(F.col("content_null"), "no_content")
        .when(~F.col("has_element") | F.col("listing_json").isNull(), "no_element")
        .when(~F.col("is_object"), "bad_json")
        .when(F.col("doc_id").isNull(), "no_id")
    )


def valid_documents(parsed: DataFrame) -> DataFrame:
    """Documents that pass every check; one row per page event."""
    return with_listing(parsed).filter(quarantine_reason().isNull())


# ----------------------------------------------------------------- row builders


def _attr(name: str) -> Column:
    camel = snake_to_camel(name)
    if name == "offer_type":
        return F.col("doc.type")
    if name == "type":
        return F.col("doc.property.type")
    if name == "minimum_rental_period_month":
        return F.col("doc.property.minimumRentalPeriodMonth")
    return F.coalesce(F.col(f"doc.property.`{camel}`"), F.col(f"doc.`{camel}`"))


def property_rows(docs: DataFrame) -> DataFrame:
    # Numeric attributes are normalised to text in one projection and mapped to
    # numbers in the next, so each text is computed once and the generated code
    # of the 56-column row stays small.
    texts, cols = [], []
    for name, type_ in S.REAL_ESTATE.columns:
        if name == "id":
            c = F.col("doc_id")
        elif name in _FK_FIELDS:
            f = _FK_FIELDS[name]
            c = F.coalesce(F.col(f"doc.{f}"), F.col(f"doc.property.{f}"))
        elif type_ == "double":
            texts.append(flag_text(_attr(name)).alias(f"_text_{name}"))
            c = flag_text_to_double(F.col(f"_text_{name}"))
        elif type_ == "timestamp":
            c = F.try_to_timestamp(_attr(name))
        else:
            c = _attr(name)
        cols.append(c.cast(type_).alias(name))
    staged = docs.select("doc_id", "doc", "fetched_at", "event_id", *texts)
    return staged.select(*cols, "fetched_at", "event_id", F.lit(0).alias("neg_pos"))


def seller_rows(docs: DataFrame) -> DataFrame:
    s = F.col("doc.seller")
    return docs.filter(s.isNotNull()).select(
        s["id"].alias("id"),
        s["name"].alias("name"),
        s["websiteUrl"].alias("website_url"),
        s["office"].getField("name").alias("agency"),
        strict_flag(s["hideContactForm"]).alias("hide_contact_form"),
        strict_flag(s["realtorsProhibited"]).alias("realtors_prohibited"),
        "fetched_at",
        "event_id",
        F.lit(0).alias("neg_pos"),
    )


def _exploded(docs: DataFrame, array: Column, alias: str = "el") -> DataFrame:
    return docs.select(
        "doc_id", "fetched_at", "event_id", F.posexplode(array).alias("pos", alias)
    ).filter(F.col(alias).isNotNull()).withColumn("neg_pos", -F.col("pos"))


def price_rows(docs: DataFrame) -> DataFrame:
    e = _exploded(docs, F.col("doc.prices"))
    return e.select(
        F.col("doc_id").alias("property_id__id"),
        F.col("el")["currency"].alias("currency"),
        F.col("el")["amount"].alias("amount"),
        F.col("el")["interval"]["y"].alias("interval_y"),
        F.col("el")["interval"]["m"].alias("interval_m"),
        F.col("el")["interval"]["d"].alias("interval_d"),
        *ORDER,
    )


def label_rows(docs: DataFrame) -> DataFrame:
    e = _exploded(docs, F.col("doc.labels")).filter(F.col("el")["name"].isNotNull())
    return e.select(
        F.col("doc_id").alias("property_id__id"), F.col("el")["name"].alias("label"), *ORDER
    )


def heating_rows(docs: DataFrame) -> DataFrame:
    e = _exploded(docs, F.col("doc.heatingTypes"))
    return e.select(
        F.col("doc_id").alias("property_id__id"), F.col("el").alias("heating_type"), *ORDER
    )


def contact_rows(docs: DataFrame) -> DataFrame:
    e = _exploded(docs, F.col("doc.contactPhoneNumbers.numbers"))
    return e.select(
        F.col("doc_id").alias("property_id__id"), F.col("el").alias("phone_number"), *ORDER
    )


def parking_rows(docs: DataFrame) -> DataFrame:
    p = F.col("doc.parking")
    return docs.filter(p.isNotNull()).select(
        F.col("doc_id").alias("property_id__id"),
        p["type"].alias("type"),
        p["condition"].alias("condition"),
        p["price"]["currency"].alias("currency"),
        p["price"]["amount"].alias("amount"),
        p["price"]["interval"]["y"].alias("interval_y"),
        p["price"]["interval"]["m"].alias("interval_m"),
        p["price"]["interval"]["d"].alias("interval_d"),
        "fetched_at",
        "event_id",
        F.lit(0).alias("neg_pos"),
    )


def utility_cost_rows(docs: DataFrame) -> DataFrame:
    u = F.col("doc.utilityCosts")
    return docs.filter(u.isNotNull()).select(
        F.col("doc_id").alias("property_id__id"),
        u["currency"].alias("currency"),
        u["amount"].alias("amount"),
        u["interval"]["y"].alias("interval_y"),
        u["interval"]["m"].alias("interval_m"),
        u["interval"]["d"].alias("interval_d"),
        "fetched_at",
        "event_id",
        F.lit(0).alias("neg_pos"),
    )


def location_rows(parsed: DataFrame) -> DataFrame:
    """Location elements of every page whose hierarchy document parses."""
    h = parsed.select(
        "fetched_at", "event_id", F.from_json(json_object(F.col("hierarchy_json")), LOCATION_SCHEMA).alias("h")
    )
    e = h.select(
        "fetched_at", "event_id", F.posexplode("h.locations").alias("pos", "el")
    ).filter(F.col("el").isNotNull())
    el = F.col("el")
    return e.select(
        el["id"].alias("id"),
        el["type"].alias("type"),
        el["name"].alias("name"),
        el["namePostfix"].alias("name_postfix"),
        el["slug"].alias("slug"),
        el["coordinates"].alias("coordinates"),
        el["bounds"].alias("bounds"),
        el["urlPart"].alias("url_part"),
        flag_to_double(el["parentId"]).alias("parent_id"),
        flag_to_double(el["isOfficeBuilding"]).alias("is_office_building"),
        flag_to_double(el["usableInAd"]).alias("usable_in_ad"),
        el["polygon"].alias("polygon"),
        el["inflectionFrom"].alias("inflection_from"),
        el["inflectionAt"].alias("inflection_at"),
        el["zipCode"].alias("zip_code"),
        "fetched_at",
        "event_id",
        (-F.col("pos")).alias("neg_pos"),
    )


ROW_BUILDERS = {
    "seller": seller_rows,
    "real_estate": property_rows,
    "contact": contact_rows,
    "price": price_rows,
    "utility_cost": utility_cost_rows,
    "heating": heating_rows,
    "parking": parking_rows,
    "label": label_rows,
}


def current(rows: DataFrame, spec: S.TableSpec) -> DataFrame:
    """One row per key of ``spec``: latest event wins, first element within a document.

    Rows with a null key are dropped: they cannot be upserted.
    """
    keyed = rows
    for k in spec.keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    latest = latest_per_key(keyed, spec.keys, ORDER, values=spec.column_names)
    return S.conform(latest, spec)


def current_with_order(rows: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Like ``current`` but keeps ``fetched_at`` and ``event_id`` of the chosen row."""
    keyed = rows
    for k in spec.keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    latest = latest_per_key(
        keyed, spec.keys, ORDER, values=spec.column_names + ["fetched_at", "event_id"]
    )
    return latest.select(
        *[F.col(c).cast(t).alias(c) for c, t in spec.columns], "fetched_at", "event_id"
    )


def update_rows(rows: DataFrame, spec: S.TableSpec) -> DataFrame:
    """What each event gives for each key, with the order columns (fetched_at, event_id,
    neg_pos) by which later and earlier updates of a key are told apart.  Null is a key
    value like any other here."""
    first = latest_per_key(
        rows, ["event_id", *spec.keys], ("neg_pos",), values=[*spec.column_names, "fetched_at", "neg_pos"]
    )
    return first.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns], *ORDER)
