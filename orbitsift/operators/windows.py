"""Size filtering and time window aggregation of decoded messages, for batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, window

LARGE_DIAMETER_METRES = 1000.0
WINDOW_DURATION = "5 minutes"


def filter_large_approaches(
    messages: DataFrame, min_metres: float = LARGE_DIAMETER_METRES
) -> DataFrame:
    """Return messages with an estimated diameter of at least ``min_metres``."""
    return messages.filter(col("estimated_diameter") >= min_metres)


def compute_windowed_mean_diameter(
    messages: DataFrame,
    time_column: str,
    duration: str = WINDOW_DURATION,
    slide: str | None = None,
) -> DataFrame:
    """Compute the message count and mean diameter per non-empty, UTC-aligned time window.

    Windows are tumbling, or sliding if ``slide`` is set. The start is inclusive, the end exclusive.
    """
    return (
        messages.groupBy(window(time_column, duration, slide))
        .agg(
            count("*").alias("messages"),
            avg("estimated_diameter").alias("avg_diameter"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "messages",
            "avg_diameter",
        )
    )
