"""Validate raw lines, log rows and notifications, and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from edgetally.operators.counted import counted_requests, validate_index_requests
from edgetally.operators.decode import (
    ORIGIN_COLUMNS,
    decode_for_export,
    find_invalid_lines,
)
from edgetally.operators.faults import fail_on_fault
from edgetally.operators.notifications import (
    build_manifest,
    dead_letter_events,
    parse_deliveries,
)
from edgetally.operators.resends import resend_report, deduplicate_resends
from edgetally.schemas import LOG_COLUMNS
from edgetally.sinks.tables import save_table, save_with_quarantine


def run_validation(lines: DataFrame, folder: str, *, strict: bool = False) -> DataFrame:
    """Write invalid lines to ``quarantine`` and their counts per reason to ``reasons``."""
    invalid = find_invalid_lines(lines)
    if strict:
        invalid = invalid.withColumn("fault", coalesce("stats_fault", "export_fault"))
        invalid = fail_on_fault(invalid, "fault", *ORIGIN_COLUMNS).drop("fault")
    quarantine = save_table(invalid, f"{folder}/quarantine")
    reasons = quarantine.unpivot(
        [], ["stats_fault", "export_fault"], "check", "reason"
    ).dropna()
    reasons.groupBy("check", "reason").count().write.json(f"{folder}/reasons")
    return quarantine


def run_decoding(lines: DataFrame, path: str, *, strict: bool = False) -> DataFrame:
    """Write the typed request table, with rejected lines in a separate partition."""
    decoded = decode_for_export(lines)
    if strict:
        decoded = fail_on_fault(decoded, "export_fault", *ORIGIN_COLUMNS)
    rejected_text = when(col("export_fault").isNotNull(), col("line")).alias("line")
    rows = decoded.select(*ORIGIN_COLUMNS, *LOG_COLUMNS, "export_fault", rejected_text)
    return save_with_quarantine(rows, "export_fault", path).drop("line")


def run_request_validation(logs: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid index requests to ``quarantine_path`` and return the countable ones."""
    validate_index_requests(logs).filter(col("fault").isNotNull()).write.parquet(
        quarantine_path
    )
    return counted_requests(logs)


def run_resend_deduplication(logs: DataFrame, path: str) -> DataFrame:
    """Deduplicate resent log rows, write the result and return a per-object report."""
    return resend_report(logs, save_table(deduplicate_resends(logs), path))


def run_manifest(
    deliveries: DataFrame, folder: str, *, strict: bool = False
) -> DataFrame:
    """Write parsed storage ``events`` and a dead-letter ``quarantine``, and return the manifest."""
    events = save_table(parse_deliveries(deliveries, strict=strict), f"{folder}/events")
    dead_letter_events(events).write.parquet(f"{folder}/quarantine")
    return build_manifest(events)
