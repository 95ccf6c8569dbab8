"""Build and parse the object store keys of logs and their outputs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from edgetally.functions.times import date_parts, utc_time

# The top-level folders of the log bucket.
LOG_FOLDER = "fastly_json"
STATS_FOLDER = "fastly_stats"
LOG_PREFIX = f"{LOG_FOLDER}/"

_REPLACEMENT_CHARACTER = "\ufffd"


def file_name(key: Column) -> Column:
    return substring_index(key, "/", -1)


def build_bucket_path(bucket: Column, key: Column) -> Column:
    """Build an object's path in a multi-bucket store. Escaping is a no-op for valid bucket names."""
    return concat(url_encode(bucket), lit("/"), key)


def split_bucket_path(path: Column) -> tuple[Column, Column]:
    """Split a path from :func:`build_bucket_path` into its bucket and key."""
    parts = split(path, "/", 2)
    return url_decode(parts[0]), parts[1]


def object_start(key: Column) -> Column:
    """Parse the start of a log object's time range from its file name; null if absent."""
    return utc_time(substring(file_name(key), 1, 19), separator="T")


def stats_key(key: Column) -> Column:
    """Return the key of a log's statistics document."""
    return replace(concat(key, lit(".json")), lit(LOG_FOLDER), lit(STATS_FOLDER))


def export_key(key: Column, folder: Column) -> Column:
    """Return the key of a log's download export.

    Legacy logs are stored directly under the prefix, so their date folders are derived from the
    file name. The result is null if that name is too short to contain a date.
    """
    stem = regexp_replace(key, rf"\A(?:{LOG_PREFIX})++|(?:\.log\.gz)++\z", "")
    dated_path = when(stem.contains("/"), stem).when(
        length(stem) >= 10, concat_ws("/", *date_parts(stem).values(), stem)
    )
    return concat(folder, lit("/"), dated_path, lit(".json.gz"))


def decode_key(encoded: Column) -> Column:
    """Percent-decode an object key from a notification; null if the bytes are not valid UTF-8.

    Unlike form decoding, this preserves plus signs and percent signs that are not valid escapes.
    """
    escaped = replace(
        regexp_replace(encoded, r"%(?![0-9a-fA-F]{2})", "%25"), lit("+"), lit("%2B")
    )
    # url_decode replaces invalid bytes with U+FFFD, so mask any existing U+FFFD before checking.
    masked = regexp_replace(escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    return when(
        ~url_decode(masked).contains(_REPLACEMENT_CHARACTER), url_decode(escaped)
    )
