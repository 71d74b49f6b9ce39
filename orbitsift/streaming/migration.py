"""Migration of historical messages from the legacy comma-separated topic to a JSON topic."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orbitsift.operators.messages import encode_messages, parse_legacy_messages
from orbitsift.schemas import MESSAGE
from orbitsift.sources.topics import Topic
from orbitsift.streaming.repeats import deduplicate_stream
from orbitsift.streaming.sinks import StreamRun, append_to, start


class Migration(NamedTuple):
    republished: StreamRun
    quarantined: StreamRun


def migrate_legacy(
    message_log: DataFrame, topic: Topic, target: str, every: str | None = None
) -> Migration:
    """Republish valid messages and append invalid ones with their payload to ``target/quarantine``.

    Both outputs are deduplicated. Messages keep their id and original arrival timestamp. Routing
    depends only on the payload, and each stream has its own checkpoint in ``target``, so every
    message ends up in exactly one output, even across restarts.
    """
    messages = parse_legacy_messages(message_log)
    is_readable = col("readable")
    valid_df = messages.filter(is_readable).select(
        "message_id", "arrival_ts", *MESSAGE.names
    )
    encoded_df = encode_messages(deduplicate_stream(valid_df, ["message_id"]))
    writer = topic.publisher(encoded_df.withColumnRenamed("arrival_ts", "sent_ts"))
    invalid_df = messages.filter(~is_readable).select(
        "message_id", "arrival_ts", "payload"
    )
    return Migration(
        StreamRun(
            start(message_log.sparkSession, writer, f"{target}/republished", every),
            topic.read,
        ),
        append_to(
            deduplicate_stream(invalid_df, ["message_id"]),
            f"{target}/quarantine",
            every,
        ),
    )
