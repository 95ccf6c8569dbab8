"""Reports on user agents and their platforms."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.operators import agents
from edgetally.sources.tables import read_table


def user_agent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each user agent into tool, runtime, platform, command and CI fields."""
    return agents.agent_catalog(read_table(spark, data_dir, "access_logs"))


def user_agent_fields_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each user agent with the legacy parser."""
    return agents.legacy_agent_catalog(read_table(spark, data_dir, "access_logs"))


def parser_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the legacy and current user-agent parsers."""
    return agents.compare_rules(read_table(spark, data_dir, "access_logs"))


def platform_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each platform string into CPU, operating system and version."""
    return agents.platform_catalog(read_table(spark, data_dir, "access_logs")).drop(
        "requests"
    )


def platform_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requests and spelling variants for each canonical platform name."""
    return agents.rendered_platforms(read_table(spark, data_dir, "access_logs"))
