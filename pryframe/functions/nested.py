"""Column builders for URLs and nested JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_trailing_id(url: Column) -> Column:
    """Last path segment after removing trailing slashes, as an integer; NULL otherwise
    (so a query string or fragment gives NULL)."""
    seg = F.substring_index(F.regexp_replace(url, "/+$", ""), "/", -1)
    return F.when(seg.rlike(r"^[0-9]+$"), seg).try_cast("bigint")


def resource_url(base: str, resource: str, key: Column) -> Column:
    """``<base>/<resource>/<key>/``; a NULL key gives NULL."""
    return F.concat(F.lit(f"{base.rstrip('/')}/{resource}/"), key.cast("string"), F.lit("/"))


def is_json_object(body: Column) -> Column:
    """True when the whole text parses as one JSON object (truncated or HTML bodies do not).

    The parser stops at the end of the first value, so text after it shows only when the
    body is read as the one element of a list.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))


def has_key(keys: Column, key: str) -> Column:
    """Whether a top-level key is present (possibly with a null value)."""
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def pick_by_slot(arr: Column, slot: int, path: Sequence[str], slot_field: str = "slot") -> Column:
    """Field ``path`` of the **last** element whose ``slot`` equals ``slot``; NULL if none."""
    last = F.try_element_at(F.filter(arr, lambda e: e[slot_field] == F.lit(slot)), F.lit(-1))
    for p in path:
        last = last[p]
    return last


def pick_by_position(arr: Column, i: int, path: Sequence[str]) -> Column:
    """Field ``path`` of the element at 0-based position ``i``; NULL when the list is shorter."""
    el = F.get(arr, i)
    for p in path:
        el = el[p]
    return el


def entry_value(arr: Column, name_path: Sequence[str], value_field: str, name: str, default=0) -> Column:
    """Value of the last entry whose name is ``name``; ``default`` when absent."""

    def name_of(e):
        for p in name_path:
            e = e[p]
        return e

    last = F.try_element_at(F.filter(arr, lambda e: name_of(e) == F.lit(name)), F.lit(-1))
    return F.coalesce(last[value_field], F.lit(default))
