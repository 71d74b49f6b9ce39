"""Document keys and temporary column names that are safe for any input IDs and schema."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, xxhash64

MAX_DOC_ID = 2**63 - 1


def document_key(*content_cols: Column | str) -> tuple[Column, Column]:
    """Return a non-null composite key for identifying and sorting documents.

    The first part is ``doc_id``, with nulls sorted last. The second is a hash of ``content_cols``,
    so rows that share an ID are distinct documents unless their content also matches.
    """
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)), xxhash64(
        *content_cols
    )


def make_temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"
