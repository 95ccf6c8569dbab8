"""Test the physical plan properties needed to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from edgetally.jobs.stats import compute_daily_stats
from edgetally.operators.export import export_lines
from edgetally.operators.joins import BROADCAST_LIMIT_SETTING, left_lookup
from edgetally.operators.ranking import with_position
from edgetally.operators.resends import deduplicate_resends
from edgetally.plans import packages, usage
from edgetally.sinks.tables import save_table
from edgetally.sources.log_files import read_log_lines
from edgetally.sources.tables import (
    make_line_reader,
    read_lines,
    read_table,
    table_path,
)
from edgetally.streaming.replay import replay
from edgetally.workspace import materialize, get_shared_folder
from tests.support import (
    make_df,
    make_name_table,
    make_request,
    collect_rows,
    settings,
    write_log,
)


@pytest.fixture
def explained(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def lines(spark, tmp_path):
    return read_log_lines(
        spark, [str(write_log(tmp_path / "a.log.gz", [make_request()]))]
    )


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_daily_stats_avoid_python_udfs_and_partition_by_client(explained, lines):
    plan = explained(compute_daily_stats(lines))
    assert not re.search("Python|Arrow|Pandas", " ".join(extract_operators(plan)))
    assert plan.count("from_json(") == 1
    first_shuffle, _ = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert "client" in first_shuffle


def test_export_shuffles_only_the_name_table(spark, explained, lines):
    plan = explained(export_lines(lines, make_name_table(spark, [("a-b-1", 3, 1)])))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["full_name"]
    assert "BroadcastHashJoin" in extract_operators(plan)


@pytest.mark.parametrize(
    ("report", "pushed", "columns"),
    [
        (usage.hourly_client_stats, "In(request_path", 6),
        (packages.gem_daily_downloads, "StringStartsWith(request_path,/gems/)", 7),
    ],
)
def test_reports_push_down_filters_and_prune_columns(
    spark, data_dir, explained, report, pushed, columns
):
    plan = explained(report(spark, data_dir))
    filters, schema = re.search(
        r"PushedFilters: ((?s:.*?))\nReadSchema: (.*)", plan
    ).groups()
    assert pushed in filters and schema.count(":") == columns


def test_line_reader_pushes_down_batch_key_filter(
    spark, data_dir, explained, either_join
):
    line_counts = collect_rows(
        read_table(spark, data_dir, "log_lines").groupBy("object_key").count()
    )
    keys_df = make_df(
        spark, "object_key string", [line_counts[1], line_counts[1], line_counts[3]]
    )
    batch_df = make_line_reader(spark, data_dir)(keys_df)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(object_key", explained(batch_df)
    )
    assert batch_df.count() == line_counts[1][1] + line_counts[3][1]


def test_large_lookup_avoids_broadcast_and_distributes_skewed_keys(spark, explained):
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    skewed_df = spark.range(9000, numPartitions=8).select("id", key.alias("key"))
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {BROADCAST_LIMIT_SETTING: "100000"} | no_coalesce_conf):
        joined_df = left_lookup(skewed_df, lookup_df, "key")
        assert "Broadcast" not in explained(joined_df)
        assert collect_rows(joined_df) == collect_rows(
            skewed_df.join(lookup_df, "key", "left")
        )
        key_partitions = collect_rows(joined_df.select("key", spark_partition_id()))
    for hot_key in (7, None):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            > 1
        )


def test_resend_deduplication_joins_logs_only_once(
    spark, data_dir, explained, either_join
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = explained(
            deduplicate_resends(read_table(spark, data_dir, "access_logs"))
        )
    assert "ReusedExchange" in extract_operators(plan)
    assert plan.count("hashpartitioning(hash#") <= 2


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (64, False)])
def test_read_lines_repartitions_only_when_input_has_too_few_partitions(
    spark, tmp_path, explained, files, shuffled
):
    ids_df = spark.range(20_000, numPartitions=files)
    lines_df = ids_df.selectExpr("'k' AS object_key", "id AS line_no", "'{}' AS line")
    lines_df.write.parquet(table_path(tmp_path, "log_lines"))
    plan = explained(read_lines(spark, tmp_path))
    has_many_cores = spark.sparkContext.defaultParallelism > 3
    assert ("Exchange" in extract_operators(plan)) == (shuffled and has_many_cores)


@pytest.mark.parametrize(("files", "in_place"), [(1, False), (5, True)])
def test_replay_copies_table_only_when_it_has_too_few_files(
    spark, tmp_path, files, in_place
):
    path, batches = str(tmp_path / "table"), []

    def build_writer(stream_df):
        flagged_df = stream_df.select("id", col("_metadata.file_path").contains(path))
        writer = flagged_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_rows(batch_df))
        )
        return writer.option("checkpointLocation", str(tmp_path / "progress"))

    replay(save_table(spark.range(30, numPartitions=files), path), path, build_writer)
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [(row_id, in_place) for row_id in range(30)]


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_position(spark.range(1000, numPartitions=5), desc("id"))
    assert collect_rows(numbered_df, "position", "id") == [
        (n + 1, 999 - n) for n in range(1000)
    ]


def test_materialize_writes_to_shared_folder(spark):
    assert get_shared_folder(spark) in materialize(spark.range(1)).inputFiles()[0]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
