"""Checkpointing of intermediate DataFrames for jobs with corpus-sized shuffles."""

from pyspark.sql import DataFrame

from orbitsift.session import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files.

    Spark otherwise retains them until a later garbage collection, so peak disk usage would be the
    sum over a job's steps rather than the maximum. An explicit session setting takes precedence.
    """
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df, label)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.unset(SHUFFLE_CLEANUP_CONF)
