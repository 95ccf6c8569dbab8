"""Test the reports on small synthetic datasets against manually computed results.

Each case has its own tables. Reports run concurrently because a single one leaves most cores idle.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

import pyarrow.parquet as pq
import pytest

from edgetally.plans.catalog import all_plans
from tests.support import (
    OBJECT_KEY,
    make_arrow_table,
    bundler_agent,
    download,
    event,
    make_payload,
    make_request,
    collect_rows,
    utc,
)


@dataclass(frozen=True)
class ReportCase:
    logs: list[dict]
    expected: list[tuple]
    tables: dict[str, list] = field(default_factory=dict)
    where: str = "true"


def jan(day):
    """Return a date in January 2025. Mondays fall on the 6th, 13th, 20th and 27th."""
    return date(2025, 1, day)


def jan_timestamp(day, time="10:00:00"):
    return utc(f"{jan(day)} {time}")


def make_index_request(day=6, client=1, time="10:00:00", agent=None, **agent_fields):
    """Build an index request. ``client`` is the last IP octet or the raw ``client_ip`` value."""
    address = f"192.0.2.{client}" if isinstance(client, int) else client
    return make_request(
        timestamp=f"2025-01-{day:02} {time}",
        client_ip=address,
        user_agent=agent or bundler_agent(**agent_fields),
    )


def make_download_request(full_name, *args, **kwargs):
    return make_index_request(*args, **kwargs) | {
        "request_path": f"/gems/{full_name}.gem"
    }


def make_datacenter_request(datacenter, status="200", hour=10, **overrides):
    time = f"2025-01-06 {hour:02}:30:00"
    return make_request(
        server_datacenter=datacenter,
        response_status=status,
        timestamp=time,
        **overrides,
    )


def make_geo_download(full_name, continent, country, city, size):
    location = {
        "client_continent": continent,
        "client_country": country,
        "client_city": city,
    }
    return download(full_name, response_bytes=size, **location)


def asks(query, client=1):
    return make_index_request(client=client) | {
        "request_path": "/api/v1/dependencies",
        "request_query": query,
    }


RUBYGEMS_AGENT = "RubyGems/2.7.6 x86_64-linux Ruby/2.5.1 (2018-03-29)"
NATIVE_RELEASE = {"gem": "n", "version": "1", "platform": "x86_64-linux"}

CASES = {
    "hourly_client_stats": ReportCase(
        [
            *[make_index_request(time="10:59:59")] * 2,
            make_index_request(client=None),
            make_index_request(client="0.0.0.0") | {"object_key": "other"},
            make_index_request(time="11:00:00", agent=RUBYGEMS_AGENT),
            make_index_request(client="nonsense"),
            make_index_request(time="24:00:00"),
            make_index_request() | {"tls_cipher": None},
            make_download_request("a-1"),
        ],
        [
            (jan_timestamp(6), "bundler", "2.5.0", 4, 2),
            (jan_timestamp(6), "ruby", "3.3.0", 4, 2),
            (jan_timestamp(6), "rubygems", "3.5.0", 4, 2),
            (jan_timestamp(6, "11:00:00"), "ruby", "2.5.1", 1, 1),
            (jan_timestamp(6, "11:00:00"), "rubygems", "2.7.6", 1, 1),
        ],
    ),
    "ruby_version_share": ReportCase(
        [
            make_index_request(6, ruby="3.3.0"),
            make_index_request(12, time="23:59:59", ruby="3.3.9", rest="install ci/"),
            make_index_request(7, ruby="3.10.1"),
            make_index_request(7, ruby="head"),
            make_index_request(13, time="00:00:00"),
            make_index_request(13, ruby="2.7.0"),
            make_index_request(13, rest="install ci/robot"),
            make_index_request(27),
        ],
        [
            (jan(6), False, "3.10", 1, 1 / 3, None),
            (jan(6), False, "3.3", 2, 2 / 3, None),
            (jan(13), False, "2.7", 1, 0.5, 0),
            (jan(13), False, "3.3", 1, 0.5, 2 / 3),
            (jan(13), True, "3.3", 1, 1, None),
            (jan(27), False, "3.3", 1, 1, None),
        ],
    ),
    "tool_version_matrix": ReportCase(
        [
            make_index_request(),
            make_index_request(client=2),
            make_index_request(ruby="head"),
            make_index_request(agent=RUBYGEMS_AGENT),
            make_index_request(agent="curl"),
        ],
        [
            ("2.5", "all", "all", 1, 1),
            ("2.5", "all", "none", 1, 1),
            ("3.3", "all", "2.5", 2, 2),
            ("3.3", "all", "all", 2, 2),
            ("all", "2.7", "all", 1, 1),
            ("all", "2.7", "none", 1, 1),
            ("all", "3.5", "2.5", 3, 2),
            ("all", "3.5", "all", 3, 2),
            ("all", "all", "2.5", 3, 2),
            ("all", "all", "all", 4, 2),
            ("all", "all", "none", 1, 1),
            ("none", "all", "2.5", 1, 1),
            ("none", "all", "all", 1, 1),
        ],
        where="'all' IN (ruby_series, rubygems_series)",
    ),
    "ci_system_usage": ReportCase(
        [
            make_index_request(rest="x ci/a,,a,B"),
            make_index_request(rest="x ci/b,a"),
            make_index_request(rest="x ci/"),
            make_index_request(),
            make_index_request(7),
        ],
        [
            (jan(6), "B", 1, 1, 0.25),
            (jan(6), "a", 2, 1, 0.5),
            (jan(6), "b", 1, 1, 0.25),
        ],
    ),
    "platform_family_trend": ReportCase(
        [
            make_index_request(platform="i686-linux"),
            make_index_request(12, platform="x86-linux"),
            make_index_request(platform="arm-linux-darwin"),
            make_index_request(platform="Linux"),
            make_index_request(agent="curl"),
            make_index_request(13, platform="x64-mingw32"),
        ],
        [
            (jan(6), "darwin", "arm", 1, 1, 0.25),
            (jan(6), "linux", "x86", 2, 1, 0.5),
            (jan(6), "other", "", 1, 1, 0.25),
            (jan(13), "windows", "x64", 1, 1, 1),
        ],
    ),
    "platform_render": ReportCase(
        [
            make_index_request(platform=platform)
            for platform in ("i386-linux", *["i686-linux"] * 2, "darwin9", "", "-x")
        ],
        [("darwin9", 1, 1, True), ("x86-linux", 3, 2, True)],
    ),
    "client_version_history": ReportCase(
        [
            *(make_index_request(6, ruby=ruby) for ruby in ("3.9", "3.10")),
            *(make_index_request(9, ruby=ruby) for ruby in ("3.9", "3.9", "4.0")),
            make_index_request(10, ruby="3.10"),
            make_index_request(20, ruby="3.9"),
            make_index_request(client=None),
        ],
        [
            ("192.0.2.1", "3.10", jan(10), jan(20), 1),
            ("192.0.2.1", "3.9", jan(6), jan(10), 2),
            ("192.0.2.1", "3.9", jan(20), None, 1),
        ],
    ),
    "client_upgrade_paths": ReportCase(
        [
            make_index_request(day, ruby=ruby)
            for day, ruby in enumerate(
                "3.9.0 3.10.0 3.9.0 3.10.0 3.10.1 head 2.0.0".split(), 1
            )
        ]
        + [
            make_index_request(1, 2, ruby="3.9.5"),
            make_index_request(9, 2, ruby="3.10.5"),
        ],
        [
            ("3.10", "3.10", "same", 1, 1),
            ("3.10", "3.9", "down", 1, 1),
            ("3.9", "3.10", "up", 3, 2),
        ],
    ),
    "client_retention_cohorts": ReportCase(
        [
            make_index_request(20),
            make_index_request(20),
            make_index_request(12),
            make_index_request(6, 2),
            make_index_request(13, 3),
            make_index_request(6, None),
        ],
        [(jan(6), 0, 2, 2, 1), (jan(6), 2, 1, 2, 0.5), (jan(13), 0, 1, 1, 1)],
    ),
    "bundler_command_runs": ReportCase(
        [
            *[make_index_request(rest="update")] * 2,
            make_download_request("not-known-1", 7, 2, rest="install options/jobs ci/"),
            make_download_request("a-1", 6, None, rest="update")
            | {"response_status": "404"},
            make_index_request(time="never"),
            make_index_request(client="nonsense", run=2),
            make_index_request(agent=RUBYGEMS_AGENT),
        ],
        [
            (
                f"{1:016x}",
                jan_timestamp(6),
                jan_timestamp(7),
                4,
                2,
                1,
                2,
                "2.5.0",
                "install",
                "jobs",
                "",
            ),
            (
                f"{2:016x}",
                jan_timestamp(6),
                jan_timestamp(6),
                1,
                1,
                0,
                0,
                "2.5.0",
                "install",
                None,
                None,
            ),
        ],
    ),
    "count_once_audit": ReportCase(
        [
            make_index_request(),
            *[make_index_request(run=2)] * 3,
            make_download_request("a-1", run=3),
            make_download_request("a-1", run=4, bundler="1.0"),
        ],
        [("1.0", 1, 1, 0, 0, 0), ("2.5.0", 3, 1, 1, 1, 4 / 3)],
    ),
    "option_usage_by_command": ReportCase(
        [
            *[make_index_request(rest="exec rake options/a,,a,B")] * 2,
            make_index_request(run=2, rest="exec options/a"),
            make_index_request(run=3, rest="exec options/"),
            make_index_request(run=4, rest="exec"),
            make_index_request(run=5, rest=" options/a"),
        ],
        [("", "a", 1, 1), ("exec", "B", 1, 0.25), ("exec", "a", 2, 0.5)],
    ),
    "gem_daily_downloads": ReportCase(
        [
            *[make_download_request("a-1")] * 2,
            make_download_request("a-2", 6, None) | {"response_status": "+304"},
            make_download_request("a-1", 9, "nonsense"),
            make_download_request("A-1"),
            make_download_request("a-1") | {"response_status": "404"},
            make_download_request("a-1", 32),
        ],
        [
            ("A", jan(6), 1, 0, 1, 1, 1),
            ("a", jan(6), 3, 1, 2, 2, 3),
            ("a", jan(9), 1, 0, 1, 0, 4),
        ],
    ),
    "top_gems_by_week": ReportCase(
        [make_download_request(f"g{n:02}-1", 12) for n in (*range(1, 26), 24)]
        + [
            make_download_request(f"{gem}-1", 13)
            for gem in ("g25", "g25", "new", "Z", "g24")
        ]
        + [make_download_request("g25-1", 27)],
        [
            (jan(6), 1, "g24", 2, None),
            *((jan(6), n + 1, f"g{n:02}", 1, None) for n in range(1, 20)),
            (jan(13), 1, "g25", 2, 25),
            (jan(13), 2, "Z", 1, None),
            (jan(13), 3, "g24", 1, 1),
            (jan(13), 4, "new", 1, None),
            (jan(27), 1, "g25", 1, None),
        ],
    ),
    "gem_runtime_support": ReportCase(
        [
            make_download_request("a-1", ruby=ruby)
            for ruby in "3.9.1 03.09 3.10 10.0 3.1234567890 3".split()
        ],
        [
            ("a", 3, 9, 2, 0.5, 1),
            ("a", 3, 10, 1, 0.25, 0.5),
            ("a", 10, 0, 1, 0.25, 0.25),
        ],
    ),
    "gem_download_sources": ReportCase(
        [
            make_download_request("a-1", rest="x ci/robot"),
            make_download_request("a-2", rest="x ci/"),
            *[make_download_request("a-1", 6, None, agent=RUBYGEMS_AGENT)] * 3,
            make_download_request("b-1", 6, "nonsense", agent="Ruby, Gems 1"),
            make_download_request("b-1", 6, None) | {"user_agent": None},
        ],
        [("a", 5, 1, 4, 0, 2), ("b", 2, 0, 0, 2, 0)],
    ),
    "release_adoption": ReportCase(
        [make_download_request("a-1", day) for day in (1, 2, 7, 8)]
        + [make_download_request("a-2", day) for day in (2, 8, 8, 9)]
        + [make_download_request("a-3", 9)],
        [
            ("a", "1", jan(1), 3, 0.75, jan(1)),
            ("a", "2", jan(2), 3, 0.5, jan(8)),
            ("a", "3", jan(9), 1, 0.5, None),
        ],
    ),
    "native_build_gaps": ReportCase(
        [
            make_download_request("n-1-x86_64-linux") | NATIVE_RELEASE,
            *[make_download_request("n-1")] * 3,
            make_download_request("n-2", platform="java"),
            make_download_request("n-1", agent="curl"),
            make_download_request("pure-1"),
        ],
        [("n", "linux", "x86_64", 4, 3, 0.75), ("n", "other", "", 1, 1, 1)],
    ),
    "downloads_by_geography": ReportCase(
        [
            make_geo_download("a-1", "EU", "X", "town", 2**32 - 1),
            make_geo_download("a-2", "EU", "Y", "town", 2**32),
            make_geo_download("b-1", None, "", None, -1),
            make_geo_download("b-1", "", None, "", 1),
        ],
        [
            ("city", "", "", "", 2, 1, 1),
            ("city", "EU", "X", "town", 1, 1, 2**32 - 1),
            ("city", "EU", "Y", "town", 1, 1, 0),
            ("continent", "", "", "", 2, 1, 1),
            ("continent", "EU", "", "", 2, 1, 2**32 - 1),
            ("country", "", "", "", 2, 1, 1),
            ("country", "EU", "X", "", 1, 1, 2**32 - 1),
            ("country", "EU", "Y", "", 1, 1, 0),
            ("world", "", "", "", 4, 2, 2**32),
        ],
    ),
    "download_spikes": ReportCase(
        [
            *[
                make_download_request("even-1", 1),
                make_download_request("over-1", 1),
                make_download_request("forgotten-1", 1),
            ]
            * 14,
            *[make_download_request("even-1", 8), make_download_request("over-1", 8)]
            * 8,
            make_download_request("over-1", 8),
            *[
                make_download_request("early-1", 7),
                make_download_request("forgotten-1", 9),
            ]
            * 5,
            *[make_download_request("few-1", 9)] * 4,
        ],
        [("forgotten", jan(9), 5, 0), ("over", jan(8), 9, 2)],
    ),
    "dependency_api_demand": ReportCase(
        [
            asks("x=1&gems=a%2cB,,a%2C c&gems=z"),
            asks("gems=a", None),
            asks("gems=a,d%20", "nonsense"),
            *map(asks, ("moregems=z", "gems=", "", None)),
        ],
        [(" c", 1, 1), ("B", 1, 1), ("a", 3, 2), ("d%20", 1, 0)],
    ),
    "cache_efficiency": ReportCase(
        [
            make_datacenter_request("A", cache_state="HIT-CLUSTER", response_bytes=30),
            make_datacenter_request("A", cache_state="HIT", response_bytes=2**32),
            make_datacenter_request("A", cache_state="hit", response_bytes=10),
            make_datacenter_request(None, cache_state=None, response_bytes=-1),
            make_datacenter_request("", cache_state="MISS", response_bytes=None),
            make_datacenter_request("A", hour=25),
        ],
        [(jan(6), "", 2, 0, 0, 0, None), (jan(6), "A", 3, 2, 2 / 3, 40, 0.75)],
    ),
    "latency_percentiles": ReportCase(
        [
            make_datacenter_request("A", time_elapsed=ms)
            for ms in (0, 1, 1, 1, 5, 6, 7, 8, 9, 2**32 - 1)
        ]
        + [make_datacenter_request("A", time_elapsed=ms) for ms in (-1, 2**32, None)]
        + [
            make_datacenter_request(None, cache_state=None, time_elapsed=ms)
            for ms in (3, 1, 2)
        ],
        [("", False, 3, 2, 3, 3, 3), ("A", True, 10, 5, 9, 2**32 - 1, 2**32 - 1)],
    ),
    "error_incidents": ReportCase(
        [
            make_datacenter_request("A", status, hour)
            for status in ("500", "+0599")
            for hour in (1, 2, 4, 5)
        ]
        + [make_datacenter_request("A", "200", 2)] * 18
        + [make_datacenter_request("A", "200", 5)] * 19
        + [
            make_datacenter_request("B", status)
            for status in ("503", "600", " 500", "499")
        ]
        + [make_datacenter_request(None, "500")] * 2,
        [
            ("A", jan_timestamp(6, "01:00:00"), jan_timestamp(6, "03:00:00"), 22, 4),
            ("A", jan_timestamp(6, "04:00:00"), jan_timestamp(6, "05:00:00"), 2, 2),
        ],
    ),
    "legacy_tls_exposure": ReportCase(
        [
            make_index_request(client=client) | {"tls_version": version}
            for client, versions in {
                1: ("TLSv1", "TLSv1.2"),
                2: ("TLSv1.1", "", None),
                None: ("TLSv1",),
            }.items()
            for version in versions
        ]
        + [
            make_request(user_agent=agent, tls_version="tlsv1")
            for agent in (None, "/odd")
        ],
        [("", 2, 0, 1, 0), ("bundler", 4, 3, 2, 1)],
    ),
    "log_column_profile": ReportCase(
        [
            make_datacenter_request(None, gem=""),
            make_datacenter_request("", gem=" ", cache_hits=None),
            make_datacenter_request("A", cache_hits=0),
        ],
        [
            ("", "cache_hits", 2, 1, 0, False),
            ("", "gem", 2, 0, 1, False),
            ("A", "cache_hits", 1, 0, 0, False),
            ("A", "gem", 1, 1, 0, True),
        ],
        where="column_name IN ('gem', 'cache_hits', 'server_datacenter')",
    ),
    "log_delivery_lag": ReportCase(
        [
            make_index_request(6) | {"object_key": "in time"},
            make_index_request(6) | {"object_key": "late"},
            make_index_request(6),
            make_index_request(7) | {"object_key": "late"},
            make_index_request(8),
        ],
        [
            (jan(6), 3, 1, 1, jan_timestamp(7, "06:00:00.5"), 20 * 3600),
            (jan(7), 1, 0, 0, jan_timestamp(7, "06:00:00.5"), -4 * 3600),
            (jan(8), 1, 1, 0, None, None),
        ],
        {
            "log_objects": [
                ("in time", 1, jan_timestamp(7, "06:00:00")),
                ("late", 1, jan_timestamp(7, "06:00:00.5")),
            ]
        },
    ),
    "notification_reconciliation": ReportCase(
        [],
        [
            ("fastly_json/a b", 2, 1, 0, "matched"),
            ("fastly_json/a+b", 1, 0, None, "not_listed"),
            ("fastly_json/quiet", 0, 0, 5, "not_announced"),
        ],
        {
            "log_objects": [
                ("fastly_json/a b", 0),
                ("fastly_json/quiet", 5),
                ("other", 1),
            ],
            "notifications": [
                (
                    1,
                    jan_timestamp(6),
                    make_payload(
                        [event("fastly_json/a%20b")] * 2, [event("fastly_json/a+b")]
                    ),
                ),
                (
                    2,
                    jan_timestamp(6),
                    make_payload([event("fastly_json/a b", "ObjectRestore:Completed")]),
                ),
                (
                    3,
                    jan_timestamp(6),
                    make_payload(
                        [event("fastly_json/quiet", "ObjectRemoved"), event("other")]
                    ),
                ),
            ],
        },
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cases")
    plans = all_plans()

    def run_case(name):
        case, case_dir = CASES[name], base_dir / name
        case_dir.mkdir()
        logs = [{"object_key": OBJECT_KEY} | row for row in case.logs]
        for table, records in {
            "access_logs": logs,
            "name_lengths": [],
            **case.tables,
        }.items():
            pq.write_table(
                make_arrow_table(table, records), case_dir / f"{table}.parquet"
            )
        return collect_rows(plans[name](spark, str(case_dir)).filter(case.where))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_case, name) for name in CASES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == CASES[name].expected
