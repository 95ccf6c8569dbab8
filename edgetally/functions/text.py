"""String helpers shared by the parsers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    when,
)

_GROUP_NAME = re.compile(r"\(\?<(\w+)>")


class NamedGroups:
    """A regular expression that extracts all of its named groups in a single match.

    ``regexp_extract`` repeats the match for every group. Instead, one ``regexp_replace`` rewrites
    the string as newline-delimited groups, and ``split`` converts them to an array.

    The pattern is anchored at the start of the string, and ``.`` excludes only line feeds. Every
    capturing group needs a name; alternatives may share names. At most one group may capture line
    feeds, and its name must be passed as ``multiline``. Unmatched groups are empty strings, as are
    all groups when the input does not match.
    """

    def __init__(self, pattern: str, multiline: str | None = None):
        self._numbered = _GROUP_NAME.findall(pattern)
        self._names = sorted(
            dict.fromkeys(self._numbered), key=lambda name: name == multiline
        )
        self._pattern = rf"(?d)\A(?:{_GROUP_NAME.sub('(', pattern)})"

    def matches(self, text: Column) -> Column:
        return text.rlike(self._pattern)

    def extract(self, text: Column, name: str) -> Column:
        """Extract a single group. Its name must occur only once in the pattern."""
        return regexp_extract(text, self._pattern, self._numbered.index(name) + 1)

    def match(self, text: Column) -> Column:
        """Return all groups as an array. Store it in a column and read it with :meth:`group`."""
        replacement = "\n".join(
            "".join(
                f"${index}"
                for index, group in enumerate(self._numbered, 1)
                if group == name
            )
            for name in self._names
        )
        delimited_groups = regexp_replace(text, f"{self._pattern}?(?s:.*)", replacement)
        return split(delimited_groups, "\n", len(self._names))

    def group(self, match: Column, name: str) -> Column:
        return match[self._names.index(name)]


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def text_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    start = length(substring_index(text, delimiter, 1)) + len(delimiter) + 1
    return when(text.contains(delimiter), substr(text, start))


def distinct_items(text: Column, separator: str = ",") -> Column:
    """Split a delimited string such as ``jobs,retry`` into its distinct non-empty items."""
    return array_distinct(array_remove(split(text, separator), ""))
