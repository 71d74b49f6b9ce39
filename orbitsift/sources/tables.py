"""Batch and streaming readers for the five Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orbitsift import schemas
from orbitsift.session import materialize, make_scratch_path
from orbitsift.sources.folders import Folder

BATCH_BYTES_SETTING = "spark.orbitsift.stream.maxBytesPerTrigger"
BATCH_BYTES_PER_CORE = 128 * 2**20


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch. Any backlog is deferred, not dropped."""
    default = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that takes about ``get_max_batch_bytes`` per trigger, oldest files first."""
    return spark.readStream.option("maxBytesPerTrigger", get_max_batch_bytes(spark))


def read_raw_table(
    spark: SparkSession, path: str, schema: StructType, streaming: bool = False
) -> DataFrame:
    """Read a Parquet file or directory. A streaming read processes each file once, on arrival."""
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    if Folder(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_rate_limited_reader(spark).schema(schema).parquet(path)


def replay(df: DataFrame, order_col: str) -> DataFrame:
    """Replay a batch DataFrame as a stream whose micro-batches are ordered by ``order_col``.

    Watermarks rely on this ordering, which archived files do not guarantee.
    """
    spark = df.sparkSession
    folder = Folder(spark, make_scratch_path(spark, "replay"))
    # Materialize first: range partitioning samples its input, which would compute it twice.
    materialize(df, "unordered").repartitionByRange(order_col).write.parquet(
        f"{folder.path}/_sorted"
    )
    names = Folder(spark, f"{folder.path}/_sorted").last_names()
    for index, name in enumerate(
        sorted(filter(_is_part_file, names), key=_parse_part_number)
    ):
        # Files stream in mtime order. File systems let us set it; object stores use the copy time.
        folder.move(f"_sorted/{name}", name)
        folder.set_time(name, index + 1)
    return read_raw_table(spark, folder.path, df.schema, streaming=True)


def _is_part_file(name: str) -> bool:
    return name.startswith("part-")


def _parse_part_number(name: str) -> int:
    return int(name.split("-")[1])


def small_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored catalog, which has one row per body."""
    return read_raw_table(spark, f"{data_dir}/small_bodies.parquet", schemas.CATALOG)


def catalog_lines(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the raw CSV lines of subsequent catalog downloads."""
    path = f"{data_dir}/catalog_lines.parquet"
    return read_raw_table(spark, path, schemas.CATALOG_LINES, streaming)


def feed_documents(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the raw approach feed responses, which may contain duplicate fetches."""
    path = f"{data_dir}/feed_documents.parquet"
    return read_raw_table(spark, path, schemas.FEED_DOCUMENTS, streaming)


def approach_messages(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the topic log of JSON messages, which may contain duplicate deliveries."""
    path = f"{data_dir}/approach_messages.parquet"
    return read_raw_table(spark, path, schemas.MESSAGE_LOG, streaming)


def legacy_messages(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the topic log of comma-separated messages."""
    path = f"{data_dir}/legacy_messages.parquet"
    return read_raw_table(spark, path, schemas.DELIMITED_LOG, streaming)
