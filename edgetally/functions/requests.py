"""Classify requests and responses. The predicates read the source log columns directly."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, substring, when

# A package tool fetches one of these index files per command, or probes the dependency API once.
INDEX_PATHS = (
    "/latest_specs.4.8.gz",
    "/prerelease_specs.4.8.gz",
    "/specs.4.8.gz",
    "/versions",
)
DEPENDENCY_PATH = "/api/v1/dependencies"

PACKAGE_FOLDER = "/gems/"
PACKAGE_SUFFIX = ".gem"
SOURCE_PLATFORM = "ruby"

OK = 200
NOT_MODIFIED = 304
MAX_STATUS = 2**16 - 1
MAX_COUNTER = 2**32 - 1


def is_index_path(path: Column) -> Column:
    """Check whether a request for this path can be an index request."""
    return path.isin(*INDEX_PATHS, DEPENDENCY_PATH)


def is_package_path(path: Column) -> Column:
    """Check whether a path is ``/gems/NAME.gem`` with a non-empty, single-line name."""
    return (
        path.startswith(PACKAGE_FOLDER)
        & path.endswith(PACKAGE_SUFFIX)
        & (path != PACKAGE_FOLDER + PACKAGE_SUFFIX)
        & ~path.contains("\n")
    )


def is_index_request() -> Column:
    """Check whether a request represents one invocation of a package tool.

    A command calls the dependency API many times, but only once without a query string.
    """
    path = col("request_path")
    return path.isin(*INDEX_PATHS) | (
        (path == DEPENDENCY_PATH) & (col("request_query") == "")
    )


def is_download() -> Column:
    """Check whether a request successfully fetched a package file or revalidated a cached one."""
    status = status_code(col("response_status").cast("string"))
    return is_package_path(col("request_path")) & status.isin(OK, NOT_MODIFIED)


def download_name() -> Column:
    """Extract ``NAME-VERSION[-PLATFORM]`` from the path of a download."""
    affix_len = len(PACKAGE_FOLDER) + len(PACKAGE_SUFFIX)
    return substring(
        "request_path", len(PACKAGE_FOLDER) + 1, length("request_path") - affix_len
    )


def is_cache_hit() -> Column:
    """Check whether the CDN served the response from cache. An unknown state counts as a miss."""
    return coalesce(col("cache_state").startswith("HIT"), lit(False))


def status_code(status: Column) -> Column:
    """Parse a status string of digits with an optional plus sign. Return null if invalid."""
    return when(status.rlike(r"\A\+?[0-9]+\z"), status.try_cast("int"))


def valid_counter(value: Column) -> Column:
    """Null out a size, count or duration outside the CDN's unsigned 32-bit counter range."""
    return when(value.between(0, MAX_COUNTER), value)
