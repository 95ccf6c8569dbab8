"""Tests for distributed object store listing."""

from unittest.mock import patch

import pytest

from edgetally.operators.inventory import find_logs_needing_stats
from edgetally.sources import listing
from edgetally.sources.listing import list_objects
from tests.support import collect_rows, stops_after_commit

OBJECT_SIZES = {
    "fastly_json/.keep": 0,
    "fastly_json/2025/01/09/a b+é:%41.log.gz": 3,
    "fastly_json/_SUCCESS": 0,
    "fastly_json/_old/empty.log": 0,
    "fastly_jsonx": 1,
    "other/b.log": 2,
}


@pytest.fixture
def store(tmp_path):
    for key, size in OBJECT_SIZES.items():
        path = tmp_path / "store" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(size))
    (tmp_path / "store/fastly_json/no files").mkdir()
    return str(tmp_path / "store")


@pytest.mark.parametrize(
    "prefix", ["", "fastly_json/", "fastly_j", "fastly_json/20", "Other/"]
)
def test_lists_all_files_under_prefix(spark, store, prefix):
    actual = collect_rows(
        list_objects(spark, store, prefix), "object_key", "size_bytes"
    )
    assert actual == [
        entry for entry in OBJECT_SIZES.items() if entry[0].startswith(prefix)
    ]


def test_interrupted_listing_resumes_from_last_commit(spark, store, folder):
    for _ in range(2):
        with stops_after_commit(), pytest.raises(InterruptedError):
            list_objects(spark, store, folder=folder)
    with patch.object(listing, "_entries", wraps=listing._entries) as spy_entries:
        objects_df = list_objects(spark, store, folder=folder)
        assert collect_rows(objects_df, "object_key", "size_bytes") == list(
            OBJECT_SIZES.items()
        )
    assert spy_entries.call_count == 3


def test_empty_logs_need_stats_but_not_restore(spark, store):
    pending_df = find_logs_needing_stats(list_objects(spark, store))
    assert collect_rows(pending_df, "size_bytes", "needs_restore") == [
        (0, False),
        (3, False),
    ]
