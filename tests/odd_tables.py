"""Test tables extended with synthetic edge-case rows that no CDN should produce."""

import random
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq

from edgetally.schemas import TABLES
from tests.support import (
    make_arrow_table,
    bundler_agent,
    compact,
    event,
    make_payload,
    make_request,
)

EDGE_CASE_KEYS = [
    "",
    "/",
    "fastly_json/../../../2025-01-06T10:00:00.log.gz",
    "fastly_json/" + "é" * 300,
    "fastly_json/2025/twin.log.gz",
    "fastly_json/fastly_json/2025/twin.log.gz.log.gz",
    "fastly_json/2025/_a*{b},[c]?\\%41 \n\0.log",
    "fastly_json/0001-01-08T00:00:00",
    "fastly_json/9999-11-01T23:00:00.log",
]
EDGE_CASE_VALUES = {
    "timestamp": [
        *("0001-01-08 00:00:00", "1582-10-10 00:00:00", "1969-12-31 23:59:59"),
        *("2025-01-10 10:00:00", "2025-01-25 10:00:00", "9999-11-01 23:59:59"),
        *(
            "2025-01-01 24:00:00",
            "2025-01-01 23:59:60",
            "２025-01-01 10:00:00",
            "2025-1-1 1:1:1",
        ),
        *(
            "../../../x",
            "😀😀😀😀-😀😀-😀😀",
            "%2F=-*?-{}[]",
            "a\0b\nc\rd\te f",
            "    -  -  ",
        ),
        *("..", "null", "+12345-01-01", "2025      ", "_hid-.a-.b"),
    ],
    "user_agent": [
        bundler_agent(run=5, ruby="9" * 40 + "." + "0" * 30),
        bundler_agent(run=5, ruby="03.010.1"),
        bundler_agent(run=6, ruby="3.10", rest=" ci/ ci/,,a,a, ,"),
        bundler_agent(run=7, platform="a\nb-c-d", rest=""),
        bundler_agent(run=8, platform="-", rest="x jruby/1 truffleruby/2 options/"),
        bundler_agent(run=9, platform="i٣86-linux-é", ruby="all", bundler="none"),
        bundler_agent(
            run=10, platform='"\\\x1f\x7f ', rest="a" + " options/ ci/" * 300
        ),
        *("RubyGems/1  Ruby/2 ()", "Ruby, Gems 1", "Ruby, ", "\0", "$1\\", "(" * 5000),
    ],
    "request_path": [
        *("/versions", "/specs.4.8.gz", "/api/v1/dependencies"),
        *(
            f"/gems/{name}.gem"
            for name in ("", "-", "-1", "é-😀", "a\r-1", "é-é-1", ".gem")
        ),
    ],
    "client_ip": [
        *(
            "::",
            "0:0:0:0:0:0:0:0",
            "1::",
            "1:2:3:4:5:6:7::",
            "::2:3:4:5:6:7:8",
            "::ffff:1.2.3.4",
        ),
        *("1:2:3:4:5:6:1.2.3.4", "1.2.3.4", "1.2.3.4\n", ...),
    ],
    "request_query": ["", "", "gems=", "a=1&gems=a%2cb,,a&gems=z"],
    "response_status": ["200", "200", "+0000000000000304", "503"],
    "tls_cipher": ["", "\x0b%s"],
    "time_elapsed": [0, 2**16, 2**32 - 1],
}
TABLE_ONLY_VALUES = {
    "object_key": EDGE_CASE_KEYS,
    "response_bytes": [-(2**63), 2**32 - 1, 2**63 - 1],
    "cache_lastuse": [float("nan"), float("inf"), -0.0, 0.0],
}
NAMES = [
    ("é-é-1", 5, 1),
    (".gem", 0, 0),
    *((name, 1, 1) for name in ("", '"', "a\r\nb", "a\0")),
]


def write_edge_case_tables(source_dir, target_dir):
    for name, extra_rows in _make_edge_case_rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extended = pa.concat_tables(
            [table, make_arrow_table(name, extra_rows).cast(table.schema)]
        )
        pq.write_table(extended, f"{target_dir}/{name}.parquet")


def _make_edge_case_rows():
    rng = random.Random(7)

    def sample_fields(choices):
        return {name: rng.choice(values) for name, values in choices.items()}

    def make_notification(key):
        restore_event = event(quote(key), "ObjectRestore:Completed")
        return make_payload([event(quote(key), sequencer="", eTag=None), restore_event])

    logs = [
        make_request(**sample_fields(EDGE_CASE_VALUES | TABLE_ONLY_VALUES))
        for _ in range(2000)
    ]
    line_numbers = [-5, 0, *range(3, 40), 2**62]
    times = [
        datetime(1965 + 9 * i, 1, 1, microsecond=500)
        for i in range(len(EDGE_CASE_KEYS))
    ]
    return dict.fromkeys(TABLES, []) | {
        "access_logs": [
            *logs,
            *logs[:200],
            *({**row, "object_key": "z"} for row in logs[:50]),
        ],
        "log_lines": [
            (key, n, compact(make_request(**sample_fields(EDGE_CASE_VALUES))))
            for key in EDGE_CASE_KEYS
            for n in line_numbers
        ],
        "log_objects": [
            (key, 2**50, time, "", "") for key, time in zip(EDGE_CASE_KEYS, times)
        ],
        "name_lengths": [(-line_no, *entry) for line_no, entry in enumerate(NAMES, 1)],
        "notifications": [
            (-n - 1, times[n], make_notification(key))
            for n, key in enumerate(EDGE_CASE_KEYS)
        ],
    }
