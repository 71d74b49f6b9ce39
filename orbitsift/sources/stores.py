"""Storage backends for named tables: a JDBC database or a directory of Parquet tables."""

import logging
import re
import uuid
from collections.abc import Mapping
from typing import Literal, Protocol, get_args
from urllib.parse import urlsplit

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from orbitsift.session import is_local_mode, get_scratch_root
from orbitsift.sources.folders import Folder

log = logging.getLogger(__name__)

IfExists = Literal["fail", "replace", "append"]

JDBC_SETTINGS_PREFIX = "spark.orbitsift.jdbc."
MAX_WRITE_ATTEMPTS = 3

# SQLSTATE codes for a missing table or schema.
_TABLE_NOT_FOUND_SQLSTATES = {
    "42S02",  # Standard code, used by MySQL and H2
    "42P01",  # PostgreSQL
    "42X05",  # Derby
    "42Y07",  # Derby (missing schema)
    "42704",  # Db2
    "S0002",  # SQL Server
}


class TableExistsError(RuntimeError):
    """The table already exists, and the caller did not ask to replace it or append to it."""


class Store(Protocol):
    def exists(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...

    def write(self, name: str, df: DataFrame, if_exists: IfExists = "fail") -> int:
        """Write a table, even if ``df`` is empty, and return the table's resulting row count."""


def _check_existing_table(store: Store, name: str, if_exists: IfExists) -> bool:
    """Return whether the table exists, raising if ``if_exists`` is invalid or forbids the write."""
    if if_exists not in get_args(IfExists):
        raise ValueError(
            f"if_exists must be one of {get_args(IfExists)}, not {if_exists!r}."
        )
    table_exists = store.exists(name)
    if table_exists and if_exists == "fail":
        raise TableExistsError(f"Table {name} already exists.")
    return table_exists


def _validate_table_name(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"{name!r} is not a plain table name.")
    return name


class FolderStore:
    """A store that keeps each table as a plain Parquet subdirectory, readable by any tool.

    A table is written under ``_staging`` and renamed into place once complete. The previous
    version is kept under ``_replaced``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self, name: str) -> bool:
        return self._folder.has(_validate_table_name(name))

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(
            f"{self._folder.path}/{_validate_table_name(name)}"
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        if_exists: IfExists = "fail",
        *,
        count: bool = True,
    ) -> int | None:
        """Write a table. If ``count`` is true, read it back and return its row count."""
        table_exists = _check_existing_table(self, name, if_exists)
        if table_exists and if_exists == "append":
            if dict(df.dtypes) != dict(self.read(name).dtypes):
                raise ValueError(f"The rows do not have the columns of table {name}.")
            df.write.parquet(f"{self._folder.path}/{name}", mode="append")
        else:
            version = f"{name}-{uuid.uuid4().hex[:12]}"
            df.write.parquet(f"{self._folder.path}/_staging/{version}")
            if table_exists:
                self._folder.move(name, f"_replaced/{version}")
            self._folder.move(f"_staging/{version}", name)
        if not count:
            return None
        return (
            self._spark.read.schema(df.schema)
            .parquet(f"{self._folder.path}/{name}")
            .count()
        )


class Database:
    """A store backed by a JDBC database.

    ``options`` are Spark's JDBC options: ``user`` and ``password``, ``batchsize``, and
    ``numPartitions`` to limit the number of connections.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._options = {"url": url, "batchsize": "10000", "fetchsize": "10000"}
        self._options["numPartitions"] = str(
            min(spark.sparkContext.defaultParallelism, 64)
        )
        self._is_derby = url.startswith("jdbc:derby:")
        if self._is_derby:
            # Derby stores strings as CLOBs, which it cannot compare, and more writers slow it down.
            self._options.update(pushDownPredicate="false", numPartitions="2")
        self._options.update(options or {})

    @classmethod
    def from_session(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create a ``Database`` from the session's ``spark.orbitsift.jdbc.*`` settings.

        Without a URL, local mode falls back to an embedded database. Remote executors cannot
        reach an embedded database, so a URL is required on a cluster.
        """
        options = {
            name.removeprefix(JDBC_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_SETTINGS_PREFIX)
        }
        configured_url = options.pop("url", None)
        return cls(
            spark, url or configured_url or _get_embedded_derby_url(spark), options
        )

    def exists(self, name: str) -> bool:
        """Return whether the table exists. Other errors, such as a wrong password, are raised."""
        try:
            self._execute(f"SELECT 1 FROM {_validate_table_name(name)} WHERE 1 = 0")
        except Py4JJavaError as error:
            gateway = self._spark.sparkContext._gateway
            java_error = error.java_exception
            is_sql_error = is_instance_of(gateway, java_error, "java.sql.SQLException")
            if is_sql_error and java_error.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def read(
        self, name: str, partitioning: tuple[str, int, int] | None = None
    ) -> DataFrame:
        """Read a table, using parallel connections if ``partitioning`` is given.

        ``partitioning`` is a numeric partition column with lower and upper bounds that cover most
        of its values. Rows outside the bounds are still read.
        """
        reader = self._spark.read.format("jdbc").options(
            **self._options, dbtable=_validate_table_name(name)
        )
        if partitioning:
            column, lower, upper = partitioning
            reader = reader.options(
                partitionColumn=column, lowerBound=lower, upperBound=upper
            )
        return reader.load()

    def write(self, name: str, df: DataFrame, if_exists: IfExists = "fail") -> int:
        """Create, replace or append to a table, leaving it intact until the new rows are verified.

        Rows are written to a staging table first. Each task commits independently, so a task that
        fails just after committing inserts duplicates on retry. A row count check detects this and
        the staging table is rewritten. One transaction then swaps it in or appends its rows.
        """
        table_exists = _check_existing_table(self, name, if_exists)
        staging_table = f"{name}_{uuid.uuid4().hex[:8]}"
        expected_count = df.count()
        writer = df.write.format("jdbc").options(**self._options, dbtable=staging_table)
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.save(mode="errorifexists")
            if (staged_count := self._count(staging_table)) == expected_count:
                break
            log.warning(
                "Table %s holds %d rows instead of %d.",
                staging_table,
                staged_count,
                expected_count,
            )
            self._execute(f"DROP TABLE {staging_table}")
        else:
            raise RuntimeError(
                f"The {expected_count} rows could not be staged; {name} is as it was."
            )

        if table_exists and if_exists == "append":
            columns = ", ".join(map(self._dialect().quoteIdentifier, df.columns))
            insert_sql = (
                f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            self._execute(insert_sql, f"DROP TABLE {staging_table}")
            return self._count(name)
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        drop_statements = [f"DROP TABLE {name}"] if table_exists else []
        self._execute(
            *drop_statements, rename_sql.format(staging_table, name.rpartition(".")[2])
        )
        return staged_count

    def _dialect(self):
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _execute(self, *statements: str) -> None:
        """Run statements in a single transaction, using Spark's JDBC connection factory."""
        jvm = self._spark._jvm
        settings = jvm.PythonUtils.toScalaMap({**self._options, "dbtable": "unused"})
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _count(self, name: str) -> int:
        query = f"SELECT COUNT(*) AS n FROM {_validate_table_name(name)}"
        count_df = (
            self._spark.read.format("jdbc").options(**self._options, query=query).load()
        )
        return int(count_df.first()[0])


def _get_embedded_derby_url(spark: SparkSession) -> str:
    """Return this application's Derby URL: on disk if scratch storage is local, else in memory."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    name = f"database-{spark.sparkContext.applicationId}"
    root = get_scratch_root(spark)
    location = (
        f"{urlsplit(root).path}/" if Folder(spark, root).is_mounted() else "memory:"
    )
    return f"jdbc:derby:{location}{name};create=true"


def open_store(spark: SparkSession, uri: str) -> Store:
    """Return a ``Database`` for a ``jdbc:`` URI, otherwise a ``FolderStore``."""
    if uri.startswith("jdbc:"):
        return Database.from_session(spark, uri)
    return FolderStore(spark, uri)
