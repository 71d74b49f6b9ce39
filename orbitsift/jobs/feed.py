"""Batch jobs on landed feed responses. Each run overwrites the previous output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orbitsift.operators import feed
from orbitsift.sources.folder_table import FolderTable


def _overwrite_table(df: DataFrame, path: str) -> DataFrame:
    table = FolderTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def store_records(responses_df: DataFrame, target: str) -> DataFrame:
    """Write one typed record per listed object to the table at ``target``, and return it."""
    return _overwrite_table(feed.build_approach_records(responses_df), target)


def audit_feed(responses_df: DataFrame, target: str) -> DataFrame:
    """Write the audit results for all fetches to ``target/audit``, and return them.

    Invalid responses are written to ``target/quarantine`` with their raw payload.
    """
    audit_df = _overwrite_table(feed.audit_responses(responses_df), f"{target}/audit")
    invalid_df = audit_df.filter(col("status") != "usable")
    _overwrite_table(
        invalid_df.select("fetch_id", "request_date", "status", "response"),
        f"{target}/quarantine",
    )
    return audit_df.drop("response")
