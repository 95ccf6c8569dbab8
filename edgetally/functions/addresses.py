"""IP address normalisation. Clients are identified by their canonical address."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    format_string,
    lit,
    ltrim,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    size,
    split,
    substring_index,
    translate,
    when,
)

# Placeholder for requests logged without an address, which all count as a single client.
ANONYMOUS_ADDRESS = "0.0.0.0"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = r"\.".join([_OCTET] * 4)

# The IPv6 grammar of RFC 3986, section 3.2.2.
_H16 = r"\p{XDigit}{1,4}+"
_LS32 = rf"(?:{_H16}:{_H16}|{_IPV4})"
_IPV6 = "|".join(
    (
        rf"(?:{_H16}:){{6}}{_LS32}",
        rf"::(?:{_H16}:){{5}}{_LS32}",
        *(
            rf"(?:(?:{_H16}:){{0,{n}}}{_H16})?::(?:{_H16}:){{{4 - n}}}{_LS32}"
            for n in range(5)
        ),
        rf"(?:(?:{_H16}:){{0,5}}{_H16})?::{_H16}",
        rf"(?:(?:{_H16}:){{0,6}}{_H16})?::",
    )
)


def canonical_address(client_ip: Column) -> Column:
    """Normalise an IP address, returning null if it is invalid.

    IPv4 is unchanged, IPv6 is expanded to eight groups of four lowercase hex digits, and a null
    input becomes ``ANONYMOUS_ADDRESS``.
    """
    return (
        when(client_ip.isNull(), ANONYMOUS_ADDRESS)
        .when(client_ip.rlike(rf"\A{_IPV4}\z"), client_ip)
        .when(client_ip.rlike(rf"\A(?:{_IPV6})\z"), _expand_ipv6(client_ip))
    )


def address_family(address: Column) -> Column:
    """Classify a :func:`canonical_address` result as ``v4``, ``v6`` or ``invalid``."""
    return (
        when(address.isNull(), "invalid")
        .when(address.contains(":"), "v6")
        .otherwise("v4")
    )


def network_prefix(address: Column) -> Column:
    """Return the /24 (IPv4) or /48 (IPv6) network prefix of a canonical address."""
    return when(address.contains(":"), substring_index(address, ":", 3)).otherwise(
        substring_index(address, ".", 3)
    )


def _expand_ipv6(address: Column) -> Column:
    colon = lit(":")
    has_ipv4 = address.contains(".")
    group_count = size(array_remove(split(address, ":"), "")) + has_ipv4.cast("int")
    omitted_groups = concat(repeat(lit(":0"), 8 - group_count), colon)
    hex_address = when(has_ipv4, _embedded_ipv4_to_hex(address)).otherwise(address)
    expanded = btrim(replace(hex_address, lit("::"), omitted_groups), colon)

    # Left-pad each group to four digits: prepend three zeros, then strip the excess.
    padded = replace(concat(colon, expanded), colon, lit(":000"))
    fixed_width = ltrim(regexp_replace(padded, r":0*(?=\w{4})", ":"), colon)
    return translate(fixed_width, "ABCDEF", "abcdef")


def _embedded_ipv4_to_hex(address: Column) -> Column:
    """``::ffff:1.2.3.4`` as ``::ffff:0102:0304``."""
    octets = split(substring_index(address, ":", -1), r"\.")
    hex_suffix = format_string(
        "%02x%02x:%02x%02x", *(octets[i].cast("int") for i in range(4))
    )
    return concat(rtrim(address, lit("0123456789.")), hex_suffix)
