"""Column expressions shared by the jobs; all JVM-side and codegen-friendly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site root that detail and card links are built on.
SITE_ROOT = "https://flats.example"

# Java's \s and trim() skip no-break spaces; (?U) makes \s Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"


def utrim(c: Column) -> Column:
    """Trim Unicode white space (no-break spaces included) from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def remove_spaces(c: Column) -> Column:
    return F.regexp_replace(c, _ANY_SPACE, "")


def flag_to_double(c: Column) -> Column:
    """Flags arrive as true/false, 1/0, "true" or null: map to 1.0 / 0.0 / null.

    Other numeric text keeps its value, so measures share the same rule.
    """
    return flag_text_to_double(flag_text(c))


def flag_text(c: Column) -> Column:
    """A flag or measure as trimmed lower-case text, the input of ``flag_text_to_double``."""
    return F.lower(utrim(c.cast("string")))


def flag_text_to_double(s: Column) -> Column:
    return (
        F.when(s == "true", F.lit(1.0))
        .when(s == "false", F.lit(0.0))
        .otherwise(s.try_cast("double"))
    )


def json_object(c: Column) -> Column:
    """The text where it is one JSON object and nothing else, null otherwise.

    Spark's JSON functions stop after the first value and ignore what follows it, so the
    text is counted as the first of two array elements: anything odd around it breaks that.
    """
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    return F.when(c.rlike(r'^\s*\{\s*["}]') & alone, c)


def strict_flag(c: Column) -> Column:
    """true / 1 → 1.0, false / 0 → 0.0, anything else null."""
    s = F.lower(utrim(c.cast("string")))
    return F.when(s.isin("true", "1"), F.lit(1.0)).when(s.isin("false", "0"), F.lit(0.0))


def camel_to_snake(c: Column) -> Column:
    """camelCase to snake_case: split before a capital followed by lower case, then
    between a lower-case letter or digit and a capital, then lower-case all."""
    step = F.regexp_replace(c, r"(.)([A-Z][a-z]+)", "$1_$2")
    return F.lower(F.regexp_replace(step, r"([a-z0-9])([A-Z])", "$1_$2"))


def url_last_segment(url: Column) -> Column:
    return F.element_at(F.split(url, "/"), -1)


def url_id_text(url: Column) -> Column:
    """Last path segment before the first '?'."""
    return F.split_part(url_last_segment(url), F.lit("?"), F.lit(1))


def url_id(url: Column) -> Column:
    """Listing id of a detail URL, null when the segment is not digits only."""
    t = url_id_text(url)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def page_no(url: Column) -> Column:
    """Text after the last '=' as an integer, else 1."""
    return F.coalesce(utrim(F.element_at(F.split(url, "="), -1)).try_cast("int"), F.lit(1))


def detail_url(listing_id: Column) -> Column:
    return F.concat(F.lit(SITE_ROOT + "/"), listing_id.cast("string"))


def card_link(href: Column) -> Column:
    """Site root plus href before its first '?'."""
    return F.concat(F.lit(SITE_ROOT), F.split_part(href, F.lit("?"), F.lit(1)))


def utc_week_start(ts: Column, session_tz: str) -> Column:
    """Monday of the UTC calendar week of an instant, as a DATE."""
    wall = F.to_utc_timestamp(ts, session_tz) if session_tz.upper() != "UTC" else ts
    return F.to_date(F.date_trunc("week", wall))


def utc_week_label(ts: Column, session_tz: str) -> Column:
    return F.date_format(utc_week_start(ts, session_tz), "yyyy-MM-dd")
