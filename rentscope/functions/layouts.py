"""Card layouts as data.

A result-list page shows one card per listing.  The site has used more than one
markup for these cards; each markup is a ``CardLayout``: which elements are cards
and how each output field is read from a card.  Adding a layout is adding a value
here, not code.

Field rule kinds:

``attr``             value of attribute ``arg`` of the card, null when absent.
``attr_tail``        attribute ``arg`` without its first character, '' when absent.
``class_text``       first descendant with class token ``arg``; its text pieces each
                     trimmed of white space and joined; null when there is none.
``label_next_span``  first ``span`` below the card whose whole text is ``arg``, then
                     the next ``span`` in document order, trimmed; null without the
                     label, '' without a following span.
``span_class_text``  first ``span`` below the card with class token ``arg``, trimmed;
                     '' when there is none.
"""

from __future__ import annotations

from dataclasses import dataclass

RULE_KINDS = ("attr", "attr_tail", "class_text", "label_next_span", "span_class_text")


@dataclass(frozen=True)
class FieldRule:
    name: str
    kind: str
    arg: str

    def __post_init__(self):
        if self.kind not in RULE_KINDS:
            raise ValueError(f"unknown field rule kind {self.kind!r}")


@dataclass(frozen=True)
class CardLayout:
    name: str
    card_class: str
    fields: tuple[FieldRule, ...]
    card_tag: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


# Older result-list markup: cards carry class token "listing" and the listing id in
# data-id; the six values sit in elements with these class names.
OLD_RESULT_CARD = CardLayout(
    name="old",
    card_class="listing",
    fields=(
        FieldRule("property_id__id", "attr", "data-id"),
        FieldRule("photo_count", "class_text", "listing__photos-count"),
        FieldRule("price", "class_text", "price"),
        FieldRule("address", "class_text", "listing__address"),
        FieldRule("area_size", "class_text", "listing__data--area-size"),
        FieldRule("room_count", "class_text", "listing__data--room-count"),
        FieldRule("balcony_size", "class_text", "listing__data--balcony-size"),
    ),
)

# Newer result-list markup: cards carry class token "listing-card", the id is the
# href after its leading slash; values follow label spans with these exact words
# (photo camera icon, floor area, rooms, balcony); price and address sit in spans
# with the class tokens text-onyx and d-block.
NEW_RESULT_CARD = CardLayout(
    name="new",
    card_class="listing-card",
    fields=(
        FieldRule("property_id__id", "attr_tail", "href"),
        FieldRule("photo_count", "label_next_span", "photo_camera"),
        FieldRule("area_size", "label_next_span", "Alapterület"),
        FieldRule("room_count", "label_next_span", "Szobák"),
        FieldRule("balcony_size", "label_next_span", "Erkély"),
        FieldRule("price", "span_class_text", "text-onyx"),
        FieldRule("address", "span_class_text", "d-block"),
    ),
)

# Layouts of result-list pages in the order their cards are numbered.
RESULT_LIST_LAYOUTS = (OLD_RESULT_CARD, NEW_RESULT_CARD)

RECORD_FIELDS = (
    "property_id__id",
    "photo_count",
    "price",
    "address",
    "area_size",
    "room_count",
    "balcony_size",
)


def layout_from_dict(spec: dict) -> CardLayout:
    """Build a layout from plain data, e.g. a row of a layout table or a JSON file."""
    return CardLayout(
        name=spec["name"],
        card_class=spec["card_class"],
        card_tag=spec.get("card_tag"),
        fields=tuple(FieldRule(f["name"], f["kind"], f["arg"]) for f in spec["fields"]),
    )
