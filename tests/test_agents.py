"""Tests for user-agent parsing: known examples and fuzzing against naive reference regexes."""

import random
import re
import time
from collections import Counter

import pytest

from edgetally.functions.agents import AGENT_FIELDS
from edgetally.functions.legacy_agents import LEGACY_FIELDS
from edgetally.operators.agents import compare_rules, bundler_field_histograms
from edgetally.operators.enrich import (
    filter_bundler_commands,
    with_agent,
    with_legacy_agent,
)
from tests.support import bundler_agent, make_df, collect_rows

AGENT_PREFIX = "bundler/2.5.0 rubygems/3.5.0 ruby/3.3.0 (x86_64-pc-linux-gnu) command/"
COMMAND_ID = "0123456789abcdef"

V = "[0-9a-zA-Z.-]+"
W = "[0-9a-z.-]+"
PLAIN = "[a-z0-9.]+"
BUNDLER_RE = re.compile(
    rf"bundler/(?P<bundler>{V}) rubygems/(?P<rubygems>{V}) ruby/(?P<ruby>{V})"
    rf" \((?P<platform>[^)]*)\) command/(?P<command>.*?)(?: jruby/(?P<jruby>{V}))?"
    rf"(?: truffleruby/(?P<truffleruby>{V}))?(?: options/(?P<options>.*?))?(?: ci/(?P<ci>.*?))?"
    rf" (?P<command_id>[a-f0-9]{{16}})(?: Gemstash/{V})?"
)
RUBYGEMS_RE = re.compile(
    rf"(?:Ruby, )?RubyGems/(?P<rubygems>{W}) (?P<platform>.*) Ruby/(?P<ruby>{W}) \(.*?\)"
    rf"(?: jruby| truffleruby| rbx)?(?: Gemstash/(?P<gemstash>{W}))?"
)
LEGACY_BUNDLER_RE = re.compile(
    rf"bundler/(?P<bundler>{W}) rubygems/(?P<rubygems>{W}) ruby/(?P<ruby>{W}) \((?P<platform>.*)\)"
    rf" command/(?P<bundler_command>.*?)(?: jruby/(?P<jruby>{W}))?(?: truffleruby/{W})?"
    r"(?: options/(?P<bundler_options>\S.*)?)?(?: ci/(?P<ci>\S.*)?)? (?P<bundler_command_uid>.*)",
    re.ASCII,
)
LEGACY_RUBYGEMS_RE = re.compile(
    rf"(?:Ruby, )?RubyGems/(?P<rubygems>{W}) (?P<platform>.*) Ruby/(?P<ruby>{W})"
    rf" \((?P<ruby_build>.*?)\)(?: jruby|truffleruby)?(?: Gemstash/(?P<gemstash>{W}))?"
)
HISTOGRAM_RE = re.compile(
    rf"^bundler/(?P<bundler>{PLAIN}) rubygems/(?P<rubygems>{PLAIN}) ruby/(?P<ruby>{PLAIN})"
    r" \((?P<cpu>[^-]+)-(?P<vendor>[^-]+)-(?P<os>.+)\) command/(?P<command>.*?)"
    rf" (?:jruby/(?P<jruby>{PLAIN}) )?(?:options/(?P<options>.+?) )?(?:ci/(?P<ci>.+) )?"
    r"[a-f0-9]+(?: (?P<extra>.+))?$",
    re.MULTILINE,
)


@pytest.fixture(scope="module")
def generated():
    """Generate user agents with realistic affixes around random fragments and special characters."""
    prefixes = [
        *[AGENT_PREFIX] * 6,
        "bundler/1.0-RC rubygems/2 ruby/3 () command/",
        "bundler/1 rubygems/2 ruby/3 (a\nb-c\n-mingw) command/",
        "first line\n" + AGENT_PREFIX,
        "RubyGems/3.1 x86-darwin Ruby/2.7 (",
        "Ruby, RubyGems/3.1  Ruby/2.7 (build",
        "Ruby, Gems 1.2",
        "Ruby, ",
        "",
    ]
    fragments = [
        *"install|| | jruby/9.4| truffleruby/24| options/| options/a,,b,| ci/| ci/x,y".split(
            "|"
        ),
        *f" {COMMAND_ID}| abc|)|) command/| Ruby/3.0 (| Gemstash/1.0|,|/|$1|\\|é😀".split(
            "|"
        ),
        *"\n\r\t\x0b\u0085\u2028",
    ]
    suffixes = [f" {COMMAND_ID}"] * 4 + [
        f" {COMMAND_ID} Gemstash/2.0",
        ")",
        ") jruby",
        ") Gemstash/2",
        "",
        "\n",
    ]
    rng = random.Random(7)
    return sorted(
        {
            "".join(
                (
                    rng.choice(prefixes),
                    *rng.choices(fragments, k=size),
                    rng.choice(suffixes),
                )
            )
            for size in range(7)
            for _ in range(4000)
        }
    )


def make_agent_table(spark, agents):
    return make_df(spark, "user_agent string", [(agent,) for agent in agents])


def collect_parsed_agents(df):
    return {
        row.pop("user_agent"): {
            name: value for name, value in row.items() if value is not None
        }
        for row in df.toArrow().to_pylist()
    }


def reference_parse_agent(agent):
    if match := BUNDLER_RE.fullmatch(agent):
        fields = {
            "agent_name": "bundler",
            "agent_version": match[1],
            **match.groupdict(),
        }
    elif match := RUBYGEMS_RE.fullmatch(agent):
        fields = {
            "agent_name": "rubygems",
            "agent_version": match[1],
            **match.groupdict(),
        }
    elif match := re.fullmatch(f"Ruby, Gems ({W})", agent):
        fields = {"agent_name": "gems", "agent_version": match[1]}
    elif match := re.match("(?:Ruby, )?([^ /]+)(?:/([^ /]+))?", agent):
        fields = {"agent_name": match[1], "agent_version": match[2]}
    else:
        fields = {}
    return {name: value for name, value in fields.items() if value is not None}


def test_parses_known_agents(spark):
    expected = {
        "bundler/1.12.5 rubygems/2.6.10 ruby/2.3.1 (x86_64-pc-linux-gnu) command/install"
        " options/orig_path 95ac718b0e500f41": {
            "agent_name": "bundler",
            "agent_version": "1.12.5",
            "bundler": "1.12.5",
            "rubygems": "2.6.10",
            "ruby": "2.3.1",
            "platform": "x86_64-pc-linux-gnu",
            "command": "install",
            "options": "orig_path",
        },
        "Ruby, RubyGems/2.4.8 x86_64-linux Ruby/2.1.6 (2015-04-13 patchlevel 336)": {
            "agent_name": "rubygems",
            "agent_version": "2.4.8",
            "rubygems": "2.4.8",
            "ruby": "2.1.6",
            "platform": "x86_64-linux",
        },
        "Ruby, Gems 1.1.1": {"agent_name": "gems", "agent_version": "1.1.1"},
        "fetcher/7.58.0 (linux)": {"agent_name": "fetcher", "agent_version": "7.58.0"},
        "\tprobe": {"agent_name": "\tprobe"},
        "": {},
        " leading-space": {},
        "/x": {},
        None: {},
    }
    assert (
        collect_parsed_agents(
            with_agent(make_agent_table(spark, expected), *AGENT_FIELDS)
        )
        == expected
    )


def test_bundler_gemstash_version_is_only_in_any_gemstash(spark):
    df = make_agent_table(
        spark, [bundler_agent(rest="install options/") + " Gemstash/1.1.0"]
    )
    fields = ("options", "ci", "gemstash", "any_gemstash")
    assert collect_rows(with_agent(df, *fields), *fields) == [("", None, None, "1.1.0")]


def test_current_rules_match_reference(spark, generated):
    expected = {agent: reference_parse_agent(agent) for agent in generated}
    df = make_agent_table(spark, generated)
    assert (
        collect_parsed_agents(with_agent(df, *AGENT_FIELDS, "command_id")) == expected
    )

    command_ids = {
        agent: fields["command_id"]
        for agent, fields in expected.items()
        if "command_id" in fields
    }
    assert len(command_ids) > 1000
    assert dict(collect_rows(filter_bundler_commands(df))) == command_ids


def test_legacy_rules_match_reference(spark, generated):
    def reference_parse_legacy(agent):
        match = LEGACY_BUNDLER_RE.fullmatch(agent) or LEGACY_RUBYGEMS_RE.fullmatch(
            agent
        )
        return (
            {name: value for name, value in match.groupdict().items() if value}
            if match
            else {}
        )

    result = with_legacy_agent(make_agent_table(spark, generated), *LEGACY_FIELDS)
    assert collect_parsed_agents(result) == {
        agent: reference_parse_legacy(agent) for agent in generated
    }


def test_histograms_match_reference(spark, generated):
    os_families = {
        "darwin": "darwin",
        "linux": "linux",
        "mswin|mingw": "windows",
        "bsd": "bsd",
    }
    expected = Counter()
    for match in filter(None, map(HISTOGRAM_RE.search, generated * 2)):
        fields = {
            name: value
            for name, value in match.groupdict().items()
            if value is not None
        }
        options = fields.pop("options", "").rstrip(",")
        expected.update(fields.items())
        expected.update(("options", option) for option in options.split(",") if options)
        matched_families = [
            family
            for pattern, family in os_families.items()
            if re.search(pattern, fields["os"])
        ]
        expected.update(("platforms", family) for family in matched_families[:1])

    result = collect_rows(
        bundler_field_histograms(make_agent_table(spark, generated * 2))
    )
    assert {(field, value): total for field, value, total in result} == dict(expected)


def test_legacy_rules_parse_ci_as_part_of_options(spark):
    df = make_agent_table(
        spark, [bundler_agent(rest="install options/jobs ci/robot")] * 3
    )
    comparisons = {field: rest for field, *rest in collect_rows(compare_rules(df))}
    assert comparisons["options"] == ["different", 3, 1]
    assert comparisons["ci"] == ["only_current", 3, 1]
    assert comparisons["ruby"] == ["same", 3, 1]
    assert comparisons["jruby"] == ["both_null", 3, 1]


def test_adversarial_agents_parse_in_linear_time(spark):
    # Synthetic inputs that target catastrophic backtracking; even quadratic time would take minutes.
    fragments = (
        " options/ ci/",
        " options/x ci/x",
        ") command/",
        " Ruby/1 (",
        " a",
        "a",
        " ",
    )
    adversarial_agents = [
        prefix + fragment * (300_000 // len(fragment)) + suffix
        for prefix in (AGENT_PREFIX, AGENT_PREFIX + "x abc ", "RubyGems/1 ")
        for fragment in fragments
        for suffix in ("", "\n", f" {COMMAND_ID}", f"\n {COMMAND_ID}")
    ]
    adversarial_agents += [
        f"bundler/1 rubygems/1 ruby/1 ({suffix}" * 50_000
        for suffix in ("\n", "a-\n", "-\n")
    ]
    df = make_agent_table(spark, adversarial_agents).repartition(8)
    start_time = time.monotonic()
    for result in (
        with_agent(df, *AGENT_FIELDS),
        with_legacy_agent(df, *LEGACY_FIELDS),
        filter_bundler_commands(df),
        bundler_field_histograms(df),
    ):
        result.write.format("noop").mode("append").save()
    assert time.monotonic() - start_time < 60
