"""Reader for raw feed responses in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
)

from orbitsift.functions.times import iso_date
from orbitsift.schemas import FEED_DOCUMENTS
from orbitsift.sources.folders import Folder
from orbitsift.sources.tables import create_rate_limited_reader, read_raw_table


def read_feed(
    spark: SparkSession,
    source: str,
    streaming: bool = False,
    one_per_line: bool = False,
) -> DataFrame:
    """Read feed responses from Parquet, or from text files with one response per file or line.

    For text files, ``fetched_at`` is the modification time, and ``request_date`` is parsed from the
    file name, e.g. ``feed-2024-01-06.json``. ``fetch_id`` is a hash of the path, line position and
    text, so identical lines count as separate fetches. Streaming reads load each file whole.
    """
    if Folder(spark, source).holds_parquet():
        return read_raw_table(spark, source, FEED_DOCUMENTS, streaming)
    reader = create_rate_limited_reader(spark) if streaming else spark.read
    raw_df = reader.text(source, wholetext=streaming or not one_per_line)
    if one_per_line and streaming:
        lines = regexp_extract_all("value", lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"))
        response_cols = [posexplode(lines).alias("place", "response")]
    else:
        position = monotonically_increasing_id() if one_per_line else lit(0)
        response_cols = [position.alias("place"), col("value").alias("response")]
    file_date = regexp_extract("file.file_name", r"\d{4}-\d\d-\d\d", 0)
    return raw_df.select(col("_metadata").alias("file"), *response_cols).select(
        md5(concat_ws("\n", "file.file_path", "place", "response")).alias("fetch_id"),
        iso_date(file_date).alias("request_date"),
        col("file.file_modification_time").alias("fetched_at"),
        "response",
    )
