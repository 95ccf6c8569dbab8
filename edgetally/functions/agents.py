"""Parse package tool user agents using the current rules."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from edgetally.functions.text import NamedGroups, null_if_empty, text_after

AGENT_FIELDS = (
    "agent_name",
    "agent_version",
    "bundler",
    "rubygems",
    "ruby",
    "platform",
    "command",
    "options",
    "jruby",
    "truffleruby",
    "ci",
    "gemstash",
)

_VERSION = r"[0-9a-zA-Z.\-]+"
_LOWER_VERSION = r"[0-9a-z.\-]+"

# The four user agent formats, tried in order. User agents are untrusted input, so every pattern runs
# in linear time. The lookahead does not affect results; it rejects an invalid suffix up front.
_BUNDLER = (
    rf"bundler/(?<bundler>{_VERSION}) rubygems/(?<rubygems>{_VERSION}) ruby/(?<ruby>{_VERSION})"
    r" \((?<platform>[^)]*)\) command/(?<details>.*)"
    rf" (?<command_id>[0-9a-f]{{16}})(?: Gemstash/(?<gemstash>{_VERSION}))?\z"
)
_RUBYGEMS = (
    rf"(?:Ruby, )?RubyGems/(?<rubygems>{_LOWER_VERSION}) "
    rf"(?=.*\)(?: jruby| truffleruby| rbx)?(?: Gemstash/{_LOWER_VERSION})?\z)"
    rf"(?<platform>.*) Ruby/(?<ruby>{_LOWER_VERSION}) \(.*\)"
    rf"(?: jruby| truffleruby| rbx)?(?: Gemstash/(?<gemstash>{_LOWER_VERSION}))?\z"
)
_GEMS = rf"\ARuby, Gems ({_LOWER_VERSION})\z"
_GENERIC = r"\A(?:Ruby, )?([^ /]+)(?:/([^ /]+))?"

# Bundler's details are COMMAND[ jruby/VERSION][ truffleruby/VERSION][ options/LIST][ ci/LIST].
_JRUBY = rf" jruby/({_VERSION})(?: truffleruby/{_VERSION})?\z"
_TRUFFLERUBY = rf" truffleruby/({_VERSION})\z"

TOOL_AGENT = NamedGroups(f"{_BUNDLER}|{_RUBYGEMS}", multiline="platform")
_BUNDLER_AGENT = NamedGroups(_BUNDLER, multiline="platform")


def agent_field(name: str, user_agent: Column, match: Column) -> Column:
    """Extract a field from a user agent, given its ``TOOL_AGENT.match`` result.

    Missing fields are null, while empty fields stay empty. Supports ``AGENT_FIELDS`` plus
    ``command_id`` and ``any_gemstash``. Published statistics have never counted the proxy version
    of bundler agents, so ``gemstash`` excludes it to keep the time series comparable, while
    ``any_gemstash`` includes it.
    """

    def group(group_name: str) -> Column:
        return TOOL_AGENT.group(match, group_name)

    if name == "agent_name":
        return (
            when(group("bundler") != "", "bundler")
            .when(group("rubygems") != "", "rubygems")
            .when(is_gems_agent(user_agent), "gems")
            .when(~is_unrecognised(user_agent), regexp_extract(user_agent, _GENERIC, 1))
        )
    if name == "agent_version":
        candidates = (
            group("bundler"),
            group("rubygems"),
            regexp_extract(user_agent, _GEMS, 1),
            regexp_extract(user_agent, _GENERIC, 2),
        )
        return coalesce(*map(null_if_empty, candidates))
    if name == "platform":
        return when(group("rubygems") != "", group(name))
    if name in ("command", "jruby", "truffleruby", "options", "ci"):
        return when(group("bundler") != "", _bundler_detail(name, group("details")))
    if name == "gemstash":
        return when(group("bundler") == "", null_if_empty(group(name)))
    if name == "any_gemstash":
        return null_if_empty(group("gemstash"))
    return null_if_empty(group(name))


def command_id(user_agent: Column) -> Column:
    """Extract the ID shared by all requests of a bundler command; empty for other agents."""
    return _BUNDLER_AGENT.extract(user_agent, "command_id")


def is_gems_agent(user_agent: Column) -> Column:
    """Check whether the agent is the oldest package tool, which reports only its own version."""
    return user_agent.rlike(_GEMS)


def is_package_tool(user_agent: Column) -> Column:
    """Check whether the agent matches the bundler, rubygems or gems format."""
    return TOOL_AGENT.matches(user_agent) | is_gems_agent(user_agent)


def is_unrecognised(user_agent: Column) -> Column:
    """Check whether no format matches. The generic format only requires a leading name."""
    return substring(user_agent, 1, 1).isin("", " ", "/")


def _bundler_detail(name: str, details: Column) -> Column:
    """Extract a field from the details group of a bundler agent.

    The CI and options lists each start at the first occurrence of their prefix. Runtime versions
    are matched at the end of the remaining text.
    """
    if name == "ci":
        return text_after(details, " ci/")
    before_ci = substring_index(details, " ci/", 1)
    if name == "options":
        return text_after(before_ci, " options/")

    command = substring_index(before_ci, " options/", 1)
    has_runtime = details.contains("ruby/")
    if name == "command":
        without_runtime = regexp_replace(command, f"{_JRUBY}|{_TRUFFLERUBY}", "")
        return when(has_runtime, without_runtime).otherwise(command)
    runtime_pattern = _JRUBY if name == "jruby" else _TRUFFLERUBY
    return when(has_runtime, null_if_empty(regexp_extract(command, runtime_pattern, 1)))
