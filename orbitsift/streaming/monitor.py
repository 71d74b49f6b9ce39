"""Streaming monitor that computes the mean diameter of large objects per time window."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from orbitsift.operators.catalog import drop_incomplete
from orbitsift.operators.messages import decode_delimited, decode_messages
from orbitsift.operators.windows import (
    LARGE_DIAMETER_METRES,
    WINDOW_DURATION,
    filter_large_approaches,
    compute_windowed_mean_diameter,
)
from orbitsift.sources.tables import replay
from orbitsift.streaming.repeats import deduplicate_stream
from orbitsift.streaming.sinks import StreamRun, append_to, upsert_into

Clock = Literal["arrival", "sent", "approach", "consumer"]


@dataclass(frozen=True)
class Monitor:
    """A configurable windowed aggregation of large-object diameters.

    Attributes:
        clock: The timestamp to window by: topic arrival time, producer send time, object
            approach time, or consumer processing time.
        slide: The slide interval for overlapping windows.
        lateness: The watermark delay. If set, each window is written once when it closes, and
            its state is evicted. Otherwise late messages are never dropped: windows are updated
            indefinitely, and state grows with the topic.
        delimited: Whether payloads are comma-separated rather than JSON.
    """

    clock: Clock = "arrival"
    min_metres: float = LARGE_DIAMETER_METRES
    window: str = WINDOW_DURATION
    slide: str | None = None
    lateness: str | None = None
    delimited: bool = False

    def __post_init__(self) -> None:
        if self.delimited and self.clock == "approach":
            raise ValueError("Only the diameter is read from comma-separated messages.")

    @property
    def output_mode(self) -> str:
        return "append" if self.lateness else "update"

    def means(self, message_log: DataFrame) -> DataFrame:
        """Return a streaming DataFrame of the mean diameter per window.

        Batch input is replayed as a stream in arrival order.
        """
        time_col = f"{self.clock}_ts"
        large_objects = filter_large_approaches(
            self._decode(message_log), self.min_metres
        )
        if not message_log.isStreaming:
            large_objects = replay(large_objects, "arrival_ts")
        if self.clock == "consumer":
            # The micro-batch start time is checkpointed, so a replayed batch gets the same value.
            large_objects = large_objects.withColumn(time_col, current_timestamp())
        events = drop_incomplete(
            large_objects.select("message_id", "estimated_diameter", time_col),
            [time_col],
        )
        watermark = (time_col, self.lateness) if self.lateness else None
        # Producer retries change the arrival and processing times, but not the other timestamps.
        include_time_in_key = watermark and self.clock in ("sent", "approach")
        dedup_key = ["message_id", time_col] if include_time_in_key else ["message_id"]
        deduplicated_df = deduplicate_stream(events, dedup_key, watermark)
        return compute_windowed_mean_diameter(
            deduplicated_df, time_col, self.window, self.slide
        )

    def start(
        self, message_log: DataFrame, target: str, every: str | None = None
    ) -> StreamRun:
        """Start a streaming query that writes the window results to ``target``."""
        if self.lateness:
            return append_to(self.means(message_log), target, every)
        return upsert_into(self.means(message_log), target, ["window_start"], every)

    def _decode(self, message_log: DataFrame) -> DataFrame:
        if self.delimited:
            return decode_delimited(message_log)
        time_cols = ["approach_ts"] if self.clock == "approach" else []
        return decode_messages(message_log, "estimated_diameter", *time_cols)
