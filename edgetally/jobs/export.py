"""Export downloads as JSON lines for an analytics store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from edgetally import folders
from edgetally.functions.json_text import json_object
from edgetally.operators.decode import ORIGIN_COLUMNS
from edgetally.operators.export import DOCUMENT_SCHEMA, export_lines, flatten_documents
from edgetally.sinks.tables import quarantine_status, save_table


def run_export(
    lines: DataFrame,
    name_lines: DataFrame,
    path: str,
    *,
    gzip: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write downloads to ``path`` and invalid lines to :func:`quarantine_path`.

    Invalid lines contain IP addresses, so they are never stored under ``path``. Both outputs are
    written to the quarantine folder in a single pass, and the downloads are then moved to ``path``.
    Returns the written downloads with the user agent flattened into columns.
    """
    spark = lines.sparkSession
    quarantine_dir = quarantine_path(path)
    if folders.exists(spark, path):
        raise FileExistsError(path)
    output_line = coalesce("json_line", json_object(*ORIGIN_COLUMNS, "fault", "line"))
    (
        export_lines(lines, name_lines, strict=strict)
        .select(quarantine_status("fault").alias("kind"), output_line)
        .write.partitionBy("kind")
        .text(quarantine_dir, compression="gzip" if gzip else None)
    )
    folders.create_folder(spark, f"{quarantine_dir}/kind=accepted")
    folders.move(spark, f"{quarantine_dir}/kind=accepted", path)
    return flatten_documents(spark.read.schema(DOCUMENT_SCHEMA).json(path))


def quarantine_path(export_path: str) -> str:
    """Return the sibling folder that stores an export's invalid lines."""
    return f"{export_path.rstrip('/')}-quarantine"


def run_export_with_lineage(
    lines: DataFrame, name_lines: DataFrame, folder: str
) -> DataFrame:
    """Write ``documents`` and an ``origins`` lineage table mapping each to its source line."""
    exported = export_lines(lines, name_lines).filter(col("fault").isNull())
    lineage = save_table(
        exported.select(*ORIGIN_COLUMNS, "user_agent_json", "json_line"),
        f"{folder}/origins",
    )
    lineage.select("json_line").write.text(f"{folder}/documents")
    return lineage
