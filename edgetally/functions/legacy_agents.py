"""Parse user agents using the two legacy rule sets that historical time series still depend on.

Their quirks are intentional: changing them would cause a discontinuity in the rollups and
histograms. The lookaheads do not affect results; they ensure long agents are rejected in linear time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import get, split, when

from edgetally.functions.text import NamedGroups, null_if_empty

LEGACY_FIELDS = (
    "bundler",
    "rubygems",
    "ruby",
    "platform",
    "bundler_command",
    "jruby",
    "bundler_options",
    "ci",
    "bundler_command_uid",
    "ruby_build",
    "gemstash",
)

# The bundler and rubygems patterns used by the rollups and the request table.
_VERSION = r"[0-9a-z.\-]+"
_BUNDLER = (
    rf"bundler/(?<bundler>{_VERSION}) rubygems/(?<rubygems>{_VERSION}) ruby/(?<ruby>{_VERSION})"
    r" \((?<platform>.*)\) command/(?<bundler_command>.*?)"
    rf"(?: jruby/(?<jruby>{_VERSION}))?(?: truffleruby/{_VERSION})?"
    r"(?: options/(?<bundler_options>\S.*)?)?(?: ci/(?<ci>\S.*)?)? (?<bundler_command_uid>.*)"
)
_RUBYGEMS = (
    rf"(?:Ruby, )?RubyGems/(?<rubygems>{_VERSION}) "
    rf"(?=.*\)(?: jruby|truffleruby)?(?: Gemstash/{_VERSION})?\z)"
    rf"(?<platform>.*) Ruby/(?<ruby>{_VERSION}) \((?<ruby_build>.*)\)"
    rf"(?: jruby|truffleruby)?(?: Gemstash/(?<gemstash>{_VERSION}))?"
)
_LEGACY_AGENT = NamedGroups(rf"(?:{_BUNDLER}|{_RUBYGEMS})\z")

HISTOGRAM_FIELDS = (
    "bundler",
    "rubygems",
    "ruby",
    "cpu",
    "vendor",
    "os",
    "command",
    "jruby",
    "options",
    "ci",
    "extra",
)
_PLATFORM_FIELDS = ("cpu", "vendor", "os")

# The bundler pattern used by the histograms. A match may start on any line of the user agent.
_PLAIN_VERSION = r"[a-z0-9.]+"
_ID = r" [a-f0-9]++(?: .|$)"
# Candidate matches that start before the same hyphen all continue identically, so once one fails the
# search skips to that hyphen. Trying each candidate would take quadratic time.
_AGENT_PREFIX = (
    rf"bundler/{_PLAIN_VERSION} rubygems/{_PLAIN_VERSION} ruby/{_PLAIN_VERSION} \("
)
_EARLIER_LINES = rf"(?>(?:{_AGENT_PREFIX}[^-]*+)?+.*\n)*?"
HISTOGRAM_AGENT = NamedGroups(
    rf"(?m){_EARLIER_LINES}"
    rf"bundler/(?<bundler>{_PLAIN_VERSION}) rubygems/(?<rubygems>{_PLAIN_VERSION})"
    rf" ruby/(?<ruby>{_PLAIN_VERSION}) \((?<triple>[^-]+-[^-]+-.+)\) command/"
    rf"(?=(?>.*?(?={_ID}|\) command/)){_ID})"
    rf"(?<command>.*?) (?:jruby/(?<jruby>{_PLAIN_VERSION}) )?"
    rf"(?:options/(?=.+?{_ID})(?<options>.+?) )?(?:ci/(?<ci>.+) )?[a-f0-9]+(?: (?<extra>.+))?$",
    multiline="triple",
)


def match_legacy_agent(user_agent: Column) -> Column:
    """Match the two legacy patterns, skipping agents with a line feed, which neither allows."""
    return _LEGACY_AGENT.match(when(~user_agent.contains("\n"), user_agent))


def legacy_field(name: str, match: Column) -> Column:
    """Extract one of ``LEGACY_FIELDS`` from :func:`match_legacy_agent`; null if missing or empty."""
    return null_if_empty(_LEGACY_AGENT.group(match, name))


def histogram_field(name: str, match: Column) -> Column:
    """Extract one of ``HISTOGRAM_FIELDS`` from a ``HISTOGRAM_AGENT.match``; null if missing."""
    if name in _PLATFORM_FIELDS:
        parts = split(
            HISTOGRAM_AGENT.group(match, "triple"), "-", len(_PLATFORM_FIELDS)
        )
        return null_if_empty(get(parts, _PLATFORM_FIELDS.index(name)))
    if name == "command":
        matched = HISTOGRAM_AGENT.group(match, "bundler") != ""
        return when(matched, HISTOGRAM_AGENT.group(match, name))
    return null_if_empty(HISTOGRAM_AGENT.group(match, name))
