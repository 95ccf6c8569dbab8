"""Extract and sort the release series of version strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lit,
    ltrim,
    regexp_substr,
    struct,
    substring_index,
)


def version_series(version: Column | str) -> Column:
    """Return the leading ``major.minor`` of a version, or null if it has none."""
    return regexp_substr(version, lit(r"\A[0-9]+\.[0-9]+"))


def series_sort_key(series: Column) -> Column:
    """Build a key that sorts series numerically without overflow, so 3.10 sorts after 3.9."""

    def build_component_key(position: int) -> Column:
        digits = ltrim(substring_index(series, ".", position), lit("0"))
        return struct(length(digits).alias("length"), digits.alias("digits"))

    return array(build_component_key(1), build_component_key(-1))
