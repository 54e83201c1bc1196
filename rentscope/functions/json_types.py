"""Which JSON types stand where in a document."""

from __future__ import annotations

import json

JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array"}


def value_types(text: str | None) -> list[tuple[str, str]]:
    """Each place of a JSON object with the type of its value, places with several values once
    per type.  Names are joined by dots and ``[]`` stands for the elements of an array; nulls
    have no type.  Text that is not a JSON object gives nothing."""
    try:
        document = json.loads(text) if text else None
    except (ValueError, RecursionError):
        return []
    if not isinstance(document, dict):
        return []
    found, waiting = set(), list(document.items())
    while waiting:
        path, value = waiting.pop()
        if value is None:
            continue
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", v) for v in value]
    return sorted(found)
