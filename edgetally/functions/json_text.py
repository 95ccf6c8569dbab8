"""Strict JSON parsing and exact JSON serialisation.

``from_json`` is too permissive for validation: it coerces numbers to strings, keeps the last value
of duplicate keys and ignores trailing content. The variant type preserves each value's JSON type.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    concat,
    create_map,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    schema_of_variant,
    sequence,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Control characters that have no short escape and whose hex code contains a letter.
_CONTROL_CODES_WITH_HEX_LETTERS = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)

# Grammar for JSON scalars and empty containers.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = (
    rf"(?:{_STRING}|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null)"
)
_ELEMENT = rf"{_SPACE}(?:{_SCALAR}|\{{{_SPACE}\}}|\[{_SPACE}\]){_SPACE}"
_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_ELEMENT}"
# Group 1 captures text to preserve. Groups 2-5 capture the brackets of an innermost object or array.
_INNERMOST = (
    rf'(?s)(\A{_SPACE}\{{|{_STRING}|".*+|\d{{300}}(?=\d))(?:(?<=\d)\d*+)?'
    rf"|(\{{){_MEMBER}(?:,{_MEMBER})*+(\}})|(\[){_ELEMENT}(?:,{_ELEMENT})*+(\])"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def parse_strict_json(text: Column, data_type: str, path: str = "") -> Column:
    """Extract ``path`` as ``data_type``; null unless ``text`` is exactly one valid JSON value.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array with its hash as a sentinel, which must be parsed as the second element.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return let(
        try_parse_json(wrapped),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == sentinel,
            try_variant_get(parsed, f"$[0]{path}", data_type),
        ),
    )


def without_nesting(text: Column) -> Column:
    """Empty the nested containers of a JSON object and truncate digit sequences to 300 digits.

    This preserves whether the text is valid JSON while removing input that the parser rejects even
    in unused values: duplicate keys, over 1000 nesting levels and numbers of over 1000 digits. Each
    pass empties the innermost level, so one pass is needed per level.
    """

    def empty_innermost(acc: Column, _: Column) -> Column:
        emptied = regexp_replace(acc[0], _INNERMOST, "$1$2$3$4$5")
        return when(acc[0] == acc[1], acc).otherwise(array(emptied, acc[0]))

    passes = sequence(lit(1), regexp_count(text, lit(r"[\[{]")))
    flattened = aggregate(passes, array(text, lit("")), empty_innermost)[0]
    return when(text.rlike(r":\s*+[\[{]|(?<!\d)\d{301}"), flattened).otherwise(text)


def json_members(text: Column) -> Column:
    """Parse a JSON object into a map of variants; null for any other input."""
    return parse_strict_json(text, "map<string, variant>")


def json_string(value: Column, path: str = "") -> Column:
    """Extract the string at ``path``; null for other JSON types, as only strings cast to binary."""
    return try_variant_get(value, f"${path}", "binary").cast("string")


def json_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(lookup, variant_type), lit("number"))


def json_object(*columns: Column | str, keep_nulls: bool = True) -> Column:
    """Serialise the columns as a JSON object, preserving their order."""
    return to_json(struct(*columns), {"ignoreNullFields": json.dumps(not keep_nulls)})


def json_quote(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal."""
    return lowercase_escapes(btrim(to_json(array(text)), lit("[]")))


def lowercase_escapes(document: Column) -> Column:
    """Lowercase control character escapes for backward compatibility with downstream consumers."""
    # A raw NUL cannot occur in JSON text, so it is a safe placeholder for escaped backslashes.
    backslash = lit("\\\\")
    placeholder = lit("\0")
    lowercased = replace(document, backslash, placeholder)
    for code in _CONTROL_CODES_WITH_HEX_LETTERS:
        lowercased = replace(lowercased, lit(f"\\u{code:04X}"), lit(f"\\u{code:04x}"))
    lowercased = replace(lowercased, placeholder, backslash)
    return when(document.contains("\\u00"), lowercased).otherwise(document)
