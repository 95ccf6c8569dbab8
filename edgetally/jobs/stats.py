"""Build client statistics and user agent reports from raw log lines."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace

from edgetally.operators.agents import (
    bundler_field_histograms,
    find_invalid_agent_lines,
)
from edgetally.operators.client_stats import client_stats, client_totals
from edgetally.operators.counted import (
    counted_lines,
    rejected_lines,
    validate_and_project_lines,
)
from edgetally.operators.decode import ORIGIN_COLUMNS, decode_agents
from edgetally.operators.documents import (
    render_daily_documents,
    render_histogram_lines,
    render_stats_report_lines,
)
from edgetally.sinks.objects import write_document
from edgetally.sinks.tables import save_table, save_with_quarantine
from edgetally.workspace import cached


def compute_daily_stats(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Compute totals and unique clients per day, field and value, without writing output."""
    return client_stats(
        counted_lines(validate_and_project_lines(lines, strict=strict)), "day"
    )


def run_daily_stats(
    lines: DataFrame, folder: str, input_files: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Write ``stats``, ``quarantine`` and ``report.json``, decoding each line once.

    ``input_files`` contains the file names to list in the report.
    """
    with cached(validate_and_project_lines(lines, strict=strict)) as validated:
        rejected_lines(validated).write.parquet(f"{folder}/quarantine")
        stats = save_table(
            client_stats(counted_lines(validated), "day"), f"{folder}/stats"
        )
    ran_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_document(
        render_stats_report_lines(stats, ran_at, input_files), folder, "report.json"
    )
    return stats


def run_unknown_agents(
    lines: DataFrame, folder: str, *, strict: bool = False
) -> DataFrame:
    """Write the unrecognised agents with their origin to ``lines``, and as text to ``report``."""
    unknown_agents = save_with_quarantine(
        find_invalid_agent_lines(lines, strict=strict), "fault", f"{folder}/lines"
    )
    escaped_agent = replace("user_agent", lit("\n"), lit("\\n"))
    unknown_agents.select(escaped_agent).write.text(f"{folder}/report")
    return unknown_agents.select(*ORIGIN_COLUMNS, "user_agent")


def run_histograms(lines: DataFrame, folder: str) -> DataFrame:
    """Write the histograms of bundler agents as a table and as ``histograms.json``."""
    histograms = save_table(
        bundler_field_histograms(decode_agents(lines)), f"{folder}/histograms"
    )
    write_document(render_histogram_lines(histograms), folder, "histograms.json")
    return histograms


def publish_day_documents(stats: DataFrame, path: str) -> DataFrame:
    """Write one nested document per day, sorted by day."""
    return save_table(render_daily_documents(stats).orderBy("day"), path)


def write_partial_aggregates(lines: DataFrame, path: str) -> DataFrame:
    """Write per-object partial aggregates that can be merged into exact statistics."""
    return save_table(
        client_totals(
            counted_lines(validate_and_project_lines(lines)), "object_key", "day"
        ),
        path,
    )
