"""Declared schemas of the ten normalised tables.

A ``TableSpec`` names a table, its key columns and its columns with Spark types
in their stored order.  ``conform`` projects any DataFrame onto a spec: missing
columns become typed nulls, undeclared ones are dropped, types are cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSpec:
    name: str
    keys: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]  # (name, Spark SQL type) in stored order
    foreign_keys: tuple[tuple[str, str], ...] = ()  # (column, "table.column")

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
            for c, t in spec.columns
        ]
    )


def _cols(text: str, type_: str) -> tuple[tuple[str, str], ...]:
    return tuple((c, type_) for c in text.split())


# Property attributes stored as numbers: measures and 1.0/0.0 flags.
PROPERTY_DOUBLE_COLUMNS = (
    "area_size balcony_size has_air_conditioner has_barrier_free_access has_elevator "
    "has_equipments has_garden_access is_pets_allowed is_smoking_allowed "
    "participated_in_the_panel_program room_count small_room_count year_of_construction "
    "minimum_rental_period_month is_unincorporated_area photo_count garden_size "
    "is_bank_claim_offer is_rental_right_offer is_outdated is_active lot_size has_basement"
).split()

# Property attributes stored as text.
PROPERTY_STRING_COLUMNS = (
    "offer_type attic_type bathroom_toilet_separation building_floor_count comfort_level "
    "condition energy_efficiency_rating without_gas_connection energy_efficient is_deleted "
    "floor furnishment inner_height orientation solar_panel subtype type common_charges "
    "average_gas_consumption average_electric_consumption insulation insulation_thickness "
    "view description reference_id updated_at tender_document operational_cost"
).split()

# Document fields that feed the related tables rather than the property row.
CHILD_DOCUMENT_FIELDS = (
    "property seller labels heating_types prices parking utility_costs contact_phone_numbers"
).split()

REAL_ESTATE = TableSpec(
    "real_estate",
    ("id",),
    (
        ("id", "bigint"),
        ("cluster_id", "bigint"),
        ("location_id__id", "bigint"),
        ("seller_id__id", "bigint"),
        ("available_from", "timestamp"),
    )
    + tuple((c, "double") for c in PROPERTY_DOUBLE_COLUMNS)
    + tuple((c, "string") for c in PROPERTY_STRING_COLUMNS),
    (("location_id__id", "location.id"), ("seller_id__id", "seller.id")),
)

SELLER = TableSpec(
    "seller",
    ("id",),
    (("id", "bigint"),)
    + _cols("name website_url agency", "string")
    + _cols("hide_contact_form realtors_prohibited", "double"),
)

LOCATION = TableSpec(
    "location",
    ("id",),
    (("id", "bigint"),)
    + _cols("type name name_postfix slug coordinates bounds url_part", "string")
    + _cols("parent_id is_office_building usable_in_ad", "double")
    + _cols("polygon inflection_from inflection_at zip_code", "string"),
)

_FK = (("property_id__id", "real_estate.id"),)

CONTACT = TableSpec(
    "contact",
    ("property_id__id", "phone_number"),
    (("property_id__id", "bigint"), ("phone_number", "string")),
    _FK,
)

PRICE = TableSpec(
    "price",
    ("property_id__id", "currency"),
    (("property_id__id", "bigint"), ("currency", "string"), ("amount", "bigint"))
    + _cols("interval_y interval_m interval_d", "double"),
    _FK,
)

REAL_ESTATE_RECORD = TableSpec(
    "real_estate_record",
    ("property_id__id", "recorded"),
    (("property_id__id", "string"), ("recorded", "timestamp"))
    + _cols("photo_count price address area_size room_count balcony_size", "string"),
    _FK,
)

UTILITY_COST = TableSpec(
    "utility_cost",
    ("property_id__id",),
    (("property_id__id", "bigint"), ("currency", "string"), ("amount", "bigint"))
    + _cols("interval_y interval_m interval_d", "double"),
    _FK,
)

HEATING = TableSpec(
    "heating",
    ("property_id__id", "heating_type"),
    (("property_id__id", "bigint"), ("heating_type", "string")),
    _FK,
)

PARKING = TableSpec(
    "parking",
    ("property_id__id",),
    (("property_id__id", "bigint"), ("type", "string"), ("condition", "string"), ("currency", "string"))
    + _cols("amount interval_y interval_m interval_d", "double"),
    _FK,
)

LABEL = TableSpec(
    "label",
    ("property_id__id", "label"),
    (("property_id__id", "bigint"), ("label", "string")),
    _FK,
)

TABLES = {
    t.name: t
    for t in (
        SELLER,
        LOCATION,
        REAL_ESTATE,
        CONTACT,
        PRICE,
        REAL_ESTATE_RECORD,
        UTILITY_COST,
        HEATING,
        PARKING,
        LABEL,
    )
}
