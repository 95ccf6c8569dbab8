"""Fast-path validation for the standard layout used by nearly all CDN log lines.

A line in this layout is valid JSON with every field correctly typed and in range, so a single regex
match replaces the much slower checks in ``line_faults``. The pattern is deliberately strict:
reordered fields, escapes, whitespace and very large numbers do not match. It does accept simple
scalar fields appended to the log format.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

from edgetally.schemas import JSON_FIELD_TYPES, OPTIONAL_FIELDS

_OPTIONAL_LAYOUT_MEMBERS = (*OPTIONAL_FIELDS, "client_ip")

# List control characters individually because Java's regex engine matches a list faster than a range.
_CHARACTER = r'[^"\\' + "".join(rf"\x{code:02x}" for code in range(0x20)) + "]"
_VALUE_PATTERNS = {
    "string": f'"{_CHARACTER}*"',
    "bigint": r"(?:0|[1-9]\d{0,8})",
    "double": r"(?:0|[1-9]\d{0,14})(?:\.\d{1,15})?",
    "boolean": r"(?:true|false)",
    "status": r'(?:"[1-9]\d\d"|[1-9]\d\d)',
}
# Matches a field that is not in the log schema and whose key is not duplicated later in the line.
_UNKNOWN_MEMBER = (
    rf',"(?!(?:{"|".join(JSON_FIELD_TYPES)})")(?<name>\w++)":(?!(?s:.*)"\k<name>":)'
    rf'(?:{_VALUE_PATTERNS["string"]}|-?{_VALUE_PATTERNS["double"]}|true|false|null)'
)
_PLACEHOLDER_VALUES = {"string": '""', "bigint": "0", "double": "0", "boolean": "true"}


def extract_standard_member(line: Column, name: str) -> Column:
    """Extract a required string field from a standard-layout line; empty for any other line."""
    patterns = []
    for member, field_type in JSON_FIELD_TYPES.items():
        value_pattern = (
            f'"({_CHARACTER}+)"' if member == name else _VALUE_PATTERNS[field_type]
        )
        pattern = _member_prefix(member) + (
            f"(?:{value_pattern}|null)" if member in OPTIONAL_FIELDS else value_pattern
        )
        patterns.append(
            f"(?:{pattern})?" if member in _OPTIONAL_LAYOUT_MEMBERS else pattern
        )
    return regexp_extract(
        line, _full_line_pattern([*patterns, f"(?:{_UNKNOWN_MEMBER}){{0,16}}+"]), 1
    )


def line_signature(line: Column) -> Column:
    """Reduce a line to a low-cardinality signature with the same fields, JSON types and month.

    In a standard-layout line, the timestamp is truncated to seven characters and other strings and
    numbers are replaced with placeholders. Any other line is returned unchanged.
    """
    patterns, replacements = zip(*map(_member_signature_rule, JSON_FIELD_TYPES))
    return regexp_replace(
        line, _full_line_pattern(patterns), "{" + "".join(replacements) + "}"
    )


def _member_signature_rule(member: str) -> tuple[str, str]:
    """Return the regex and replacement that reduce a standard-layout field to its signature."""
    prefix = _member_prefix(member)
    field_type = JSON_FIELD_TYPES[member]
    group = member.replace("_", "")
    if member == "timestamp":
        return (
            f'{prefix}"(?<month>{_CHARACTER}{{0,7}}+){_CHARACTER}*"',
            prefix + '"${month}"',
        )
    if field_type == "status":
        return prefix + r'(?<quote>"?)[1-9]\d\d\k<quote>', prefix + "${quote}0${quote}"
    if member not in _OPTIONAL_LAYOUT_MEMBERS:
        return (
            prefix + _VALUE_PATTERNS[field_type],
            prefix + _PLACEHOLDER_VALUES[field_type],
        )
    if field_type == "boolean":
        return f"(?<{group}>{prefix}(?:true|false|null))?", _group_references(group)
    quote_group = f"{group}Quote"
    null_group = f"{group}Null"
    value_pattern = f'(?:(?<{quote_group}>"){_CHARACTER}*"|(?<{null_group}>null))'
    return f"(?:(?<{group}>{prefix}){value_pattern})?", _group_references(
        group, quote_group, quote_group, null_group
    )


def _group_references(*names: str) -> str:
    return "".join("${" + name + "}" for name in names)


def _member_prefix(member: str) -> str:
    return f'"{member}":' if member == "timestamp" else f',"{member}":'


def _full_line_pattern(member_patterns: Iterable[str]) -> str:
    return r"\A\{" + "".join(member_patterns) + r"\}\r?\z"
