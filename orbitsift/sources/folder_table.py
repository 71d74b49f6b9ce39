"""A versioned Parquet table with atomic overwrite, append and upsert."""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from orbitsift.operators.ordering import get_latest_per_key
from orbitsift.session import create_small_df
from orbitsift.sources.folders import Folder

# Compact the table after this many upserts to limit the number of versions merged on read.
UPSERTS_PER_REWRITE = 32

_VERSION_NAME_PATTERN = re.compile(r"(\d{12})-(whole|part)-[0-9a-f]+")
_KEY_METADATA_FIELD = "orbitsift.key"


class _Version(NamedTuple):
    number: int
    path: str


class FolderTable:
    """A directory of numbered Parquet versions, each a snapshot (``whole``) or a delta (``part``).

    Every write goes to a new subdirectory that becomes visible only once Spark writes its
    ``_SUCCESS`` marker, and nothing is ever deleted. An interrupted write therefore leaves the
    table unchanged and can be retried. Concurrent writers are not supported.

    Streaming queries pass the batch id as the version ``number`` to make writes idempotent. If it
    matches the last committed version, the write is skipped and the method returns ``False``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        """If ``schema`` is given, a table that does not exist yet reads as an empty DataFrame."""
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty_schema = schema
        self._written_schema: StructType | None = None

    def exists(self) -> bool:
        return self._last_number() >= 0

    def read(self) -> DataFrame:
        versions = list(self._current_versions())
        if not versions:
            if self._empty_schema is None:
                raise FileNotFoundError(
                    f"No table has been written at {self._folder.path}."
                )
            return create_small_df(self._spark, [], self._empty_schema)
        schema = (
            self._written_schema or self._spark.read.parquet(versions[0].path).schema
        )
        key = [
            field.name for field in schema if field.metadata.get(_KEY_METADATA_FIELD)
        ]
        read_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        reader = self._spark.read.schema(read_schema)
        if key and len(versions) > 1:
            return _merge_by_key(
                [reader.parquet(version.path) for version in reversed(versions)], key
            )
        return reader.parquet(*[version.path for version in versions])

    def replace(self, rows: DataFrame, number: int | None = None) -> bool:
        """Overwrite the table with ``rows``."""
        return self._write(rows, "whole", number)

    def append(self, rows: DataFrame, number: int | None = None) -> bool:
        """Append ``rows`` to the table. Columns missing from either side are filled with nulls.

        Readers use the latest version's schema, so each delta also includes all existing columns.
        """
        if self.exists():
            existing_df = self.read()
            dtypes = dict(existing_df.dtypes)
            if conflicts := [
                name for name, dtype in rows.dtypes if dtypes.get(name, dtype) != dtype
            ]:
                raise ValueError(
                    f"{self._folder.path} has other types for the columns {conflicts}."
                )
            rows = existing_df.limit(0).unionByName(rows, allowMissingColumns=True)
        return self._write(rows, "part", number)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], number: int | None = None
    ) -> bool:
        """Upsert ``rows``, which must be unique by ``key``, replacing rows with matching keys."""
        kind = "part"
        if sum(1 for _ in self._current_versions()) >= UPSERTS_PER_REWRITE:
            rows = _merge_by_key([self.read(), rows], key)
            kind = "whole"
        for name in key:
            rows = rows.withMetadata(name, {_KEY_METADATA_FIELD: True})
        return self._write(rows, kind, number)

    def superseded(self) -> list[str]:
        """List version paths older than the current snapshot, which a retention job may delete."""
        oldest_active = min(
            (version.path for version in self._current_versions()), default=""
        )
        names = filter(_VERSION_NAME_PATTERN.fullmatch, self._folder.last_names())
        return [
            path
            for name in names
            if (path := f"{self._folder.path}/{name}") < oldest_active
        ]

    def _write(self, rows: DataFrame, kind: str, number: int | None) -> bool:
        last_number = self._last_number()
        number = last_number + 1 if number is None else number
        if number < last_number:
            raise ValueError(
                f"{self._folder.path} is past write {number}; was a checkpoint lost?"
            )
        if number == last_number:
            return False
        path = f"{self._folder.path}/{number:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._written_schema = rows.schema
        return True

    def _last_number(self) -> int:
        return next((version.number for version in self._current_versions()), -1)

    def _current_versions(self) -> Iterator[_Version]:
        """Yield committed versions, newest first, up to and including the latest snapshot."""
        for name in self._folder.last_names():
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and self._folder.has(f"{name}/_SUCCESS"):
                yield _Version(int(match[1]), f"{self._folder.path}/{name}")
                if match[2] == "whole":
                    return


def _merge_by_key(version_dfs: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge versions, given oldest first, keeping the latest row for each key."""
    indexed_dfs = [df.withColumn("_layer", lit(i)) for i, df in enumerate(version_dfs)]
    return get_latest_per_key(
        reduce(DataFrame.unionByName, indexed_dfs), key, ["_layer"]
    ).drop("_layer")
