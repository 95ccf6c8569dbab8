"""Platform texts such as ``x86_64-linux-musl``: processor, operating system and version."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    rtrim,
    size,
    split,
    substring,
    when,
)

from edgetally.functions.text import NamedGroups, null_if_empty

# Known operating systems, in order of precedence regardless of where in the string they match.
_OS_PATTERNS = (
    r"(?<os>aix)(?<version>\d+)?",
    r"(?<os>cygwin)",
    r"(?<os>darwin)(?<version>\d+)?",
    r"\A(?<os>macruby)\z",
    r"(?<os>freebsd)(?<version>\d+)?",
    r"\A(?<os>jruby)\z",
    r"\A(?<os>java)(?<version>\d+(?:\.\d+)*+)?",
    r"\A(?<os>dalvik)(?<version>\d+)?\z",
    r"\A(?<os>dotnet)\z",
    r"\A(?<os>dotnet)(?<version>\d+(?:\.\d+)*+)",
    r"(?<os>linux)-?(?<version>\w+)?",
    r"(?<os>mingw32)",
    r"(?<os>mingw)-?(?<version>\w+)?",
    r"(?<os>mswin\d+)(?:_(?<version>\d+))?",
    r"(?<os>netbsdelf)",
    r"(?<os>openbsd)(?<version>\d+\.\d+)?",
    r"(?<os>solaris)(?<version>\d+\.\d+)?",
    r"(?<os>wasi)",
)
_OS_REGEX = NamedGroups("(?sU)" + "|".join(f".*?{pattern}" for pattern in _OS_PATTERNS))
_X86 = r"(?U)i\d86"
_NUMBER = r"(?U)\A\d+(?:\.\d+)?\z"

# OS families and the substrings that identify them, in order of precedence.
_FAMILIES = {
    "darwin": ("darwin",),
    "linux": ("linux",),
    "windows": ("mswin", "mingw"),
    "bsd": ("bsd",),
}


def platform_parts(platform: Column) -> Column:
    """Split on hyphens and drop trailing empty parts. Return null if the first part is empty."""
    has_first_part = ~substring(platform, 1, 1).isin("", "-")
    return when(has_first_part, split(rtrim(platform, lit("-")), "-"))


def match_system(parts: Column) -> Column:
    """Match the OS component of a platform against the known OS patterns."""
    num_parts = size(parts)
    return _OS_REGEX.match(
        when(num_parts == 1, _normalise_cpu(parts))
        .when(num_parts == 3, concat_ws("-", parts[1], parts[2]))
        .otherwise(parts[1])
    )


def platform_fields(parts: Column, os_match: Column) -> dict[str, Column]:
    """Derive ``cpu``, ``os`` and ``os_version`` from a parsed platform.

    Takes the results of :func:`platform_parts` and :func:`match_system`.
    """
    os_name = _OS_REGEX.group(os_match, "os")
    has_version_part = (size(parts) == 3) & get(parts, 2).rlike(_NUMBER)
    return {
        "cpu": when(size(parts) > 1, _normalise_cpu(parts)).when(
            os_name.like("mswin%32"), "x86"
        ),
        "os": (
            when(has_version_part, parts[1])
            .when(os_name == "jruby", "java")
            .when(os_name == "", "unknown")
            .otherwise(os_name)
        ),
        "os_version": when(has_version_part, parts[2]).otherwise(
            null_if_empty(_OS_REGEX.group(os_match, "version"))
        ),
    }


def render_platform(cpu: Column, os: Column, os_version: Column) -> Column:
    """Build the canonical name of a normalised platform."""
    return when(cpu.isNull() & os_version.isNotNull(), concat(os, os_version)).when(
        os.isNotNull(), concat_ws("-", cpu, os, os_version)
    )


def platform_family(platform: Column) -> Column:
    """Classify a raw platform string as ``darwin``, ``linux``, ``windows``, ``bsd`` or null."""
    return coalesce(
        *(
            when(platform.contains(keyword), family)
            for family, keywords in _FAMILIES.items()
            for keyword in keywords
        )
    )


def _normalise_cpu(parts: Column) -> Column:
    return when(parts[0].rlike(_X86), "x86").otherwise(parts[0])
