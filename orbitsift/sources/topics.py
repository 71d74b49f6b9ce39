"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends accept rows of ``message_id``, ``sent_ts`` and ``payload``, and return the columns of
``schemas.MESSAGE_LOG``. Ids may be numbers or strings; consumers only compare them.
"""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from orbitsift.schemas import MESSAGE_LOG
from orbitsift.sources.tables import get_max_batch_bytes, read_raw_table

DEFAULT_TOPIC = "near_earth_objects"
TYPICAL_MESSAGE_BYTES = 256

_PUBLISHED_LOG_SCHEMA = StructType(
    [StructField("message_id", StringType()), *MESSAGE_LOG.fields[1:]]
)


class Topic(Protocol):
    def subscribe(self) -> DataFrame:
        """Stream all messages from the start of the topic in rate-limited micro-batches."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic as a batch."""

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the messages without keys."""


class FolderTopic:
    """A topic whose log is stored in a Parquet directory or a single Parquet file."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def subscribe(self) -> DataFrame:
        return read_raw_table(self._spark, self._path, self._schema(), streaming=True)

    def read(self) -> DataFrame:
        return read_raw_table(self._spark, self._path, self._schema())

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        # A directory has no partitions or offsets, and uses the producer timestamp as arrival time.
        log_df = messages_df.withColumn("arrival_ts", col("sent_ts")).to(
            _PUBLISHED_LOG_SCHEMA
        )
        return log_df.writeStream.format("parquet").option("path", self._path)

    def _schema(self) -> StructType:
        """Return the schema of the existing files, or the producer's schema if there are none."""
        try:
            return self._spark.read.parquet(self._path).schema
        except AnalysisException:
            return _PUBLISHED_LOG_SCHEMA


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Spark's Kafka sink is at-least-once, so retries may write duplicates. The message id and send
    timestamp are therefore stored in record headers, which consumers use to deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def subscribe(self) -> DataFrame:
        max_offsets = max(get_max_batch_bytes(self._spark) // TYPICAL_MESSAGE_BYTES, 1)
        reader = self._spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        return from_kafka(reader.load(format="kafka", **self._read_options()))

    def read(self) -> DataFrame:
        return from_kafka(self._spark.read.load(format="kafka", **self._read_options()))

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        writer = to_kafka(messages_df).writeStream.format("kafka")
        return writer.options(**self.options, topic=self.name)

    def _read_options(self) -> dict[str, str]:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return defaults | self.options


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the record format expected by Spark's Kafka sink."""
    header_values = {
        "message_id": col("message_id"),
        "sent_micros": unix_micros("sent_ts"),
    }
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    return messages_df.select(
        col("payload").cast("binary").alias("value"), array(*headers).alias("headers")
    )


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to a topic log.

    Records without headers fall back to ``topic:partition:offset`` and the Kafka timestamp.
    """

    def get_header(name: str) -> Column:
        return get(F.filter("headers", lambda entry: entry.key == name), 0).value.cast(
            "string"
        )

    fallback_id = concat_ws(":", "topic", "partition", "offset")
    sent_ts = timestamp_micros(get_header("sent_micros").try_cast("bigint"))
    return records_df.select(
        coalesce(get_header("message_id"), fallback_id).alias("message_id"),
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        coalesce(sent_ts, "timestamp").alias("sent_ts"),
        col("timestamp").alias("arrival_ts"),
        col("value").cast("string").alias("payload"),
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name[?option=value]`` or in a directory."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(spark, uri)
    name = parts.path.strip("/") or DEFAULT_TOPIC
    return KafkaTopic(spark, parts.netloc, name, dict(parse_qsl(parts.query)))
