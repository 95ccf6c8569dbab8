"""Validate raw log lines. Each invalid line is assigned the first error code that applies:

* ``not_json``: not exactly one valid JSON object with unique keys
* ``missing_field``: a required field is missing or null
* ``bad_type``: a field has the wrong JSON type or is out of range
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exists,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    transform,
    when,
)

from edgetally.functions.json_text import json_members, json_string, let
from edgetally.functions.requests import MAX_COUNTER, MAX_STATUS, status_code
from edgetally.schemas import JSON_FIELD_TYPES, OPTIONAL_FIELDS

STATS_REQUIRED = (
    "timestamp",
    "request_path",
    "request_query",
    "user_agent",
    "tls_cipher",
)

_EXPORTED_MEMBER_KINDS = {
    name: field_type
    for name, field_type in JSON_FIELD_TYPES.items()
    if name != "client_ip"
}
_EXPORT_REQUIRED = tuple(
    name for name in _EXPORTED_MEMBER_KINDS if name not in OPTIONAL_FIELDS
)


def stats_fault(line: Column) -> Column:
    """Validate a line for the statistics job and return its error code, or null if valid."""

    def has_type_error(members: Column) -> Column:
        names = (*STATS_REQUIRED, "client_ip")
        return _any_member(
            members,
            names,
            lambda value: value.isNotNull() & ~_matches_type("string", value),
        )

    return _first_fault(line, STATS_REQUIRED, has_type_error)


def export_fault(line: Column) -> Column:
    """Validate a line for the export job and return its error code, or null if valid."""

    def violates_type(field_type: str, members: Column) -> Column:
        names = (
            name
            for name in _EXPORTED_MEMBER_KINDS
            if _EXPORTED_MEMBER_KINDS[name] == field_type
        )
        return _any_member(
            members,
            names,
            lambda value: ~_is_missing_or_null(value)
            & ~_matches_type(field_type, value),
        )

    def has_type_error(members: Column) -> Column:
        return reduce(
            or_,
            (
                violates_type(field_type, members)
                for field_type in sorted({*_EXPORTED_MEMBER_KINDS.values()})
            ),
        )

    # The parser would accept -0 as the integer 0 despite its sign, so rewrite it as a decimal.
    rewritten_line = regexp_replace(line, r"-0(?<![eE]-0)(?=\s*[,}])", "-0.0")
    return _first_fault(rewritten_line, _EXPORT_REQUIRED, has_type_error)


def text_member(line: Column, name: str) -> Column:
    """Extract a field from a raw line; null unless the JSON is valid and the field is a string."""
    return json_string(json_members(line)[name])


def _first_fault(
    line: Column,
    required_fields: Sequence[str],
    has_type_error: Callable[[Column], Column],
) -> Column:
    return let(
        json_members(line),
        lambda members: (
            when(members.isNull(), "not_json")
            .when(
                _any_member(members, required_fields, _is_missing_or_null),
                "missing_field",
            )
            .when(has_type_error(members), "bad_type")
        ),
    )


def _any_member(
    members: Column, names: Iterable[str], predicate: Callable[[Column], Column]
) -> Column:
    return exists(transform(lit(list(names)), lambda name: members[name]), predicate)


def _is_missing_or_null(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def _matches_type(expected_type: str, value: Column) -> Column:
    actual_type = schema_of_variant(value)
    if expected_type == "status":
        in_range = status_code(value.try_cast("string")) <= MAX_STATUS
        return actual_type.isin("STRING", "BIGINT") & coalesce(in_range, lit(False))
    if expected_type == "bigint":
        return (actual_type == "BIGINT") & value.try_cast(expected_type).between(
            0, MAX_COUNTER
        )
    if expected_type == "double":
        return actual_type.isin("BIGINT", "DOUBLE") | actual_type.startswith("DECIMAL")
    return actual_type == expected_type.upper()
