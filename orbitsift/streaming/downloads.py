"""Streaming jobs that consume catalog download lines as they arrive."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orbitsift.ml.datasets import (
    VISIBILITY_LABEL,
    assemble_features,
    build_training_table,
)
from orbitsift.operators.downloads import (
    RECENCY_COLUMNS,
    get_latest_records,
    sound_rows,
)
from orbitsift.operators.reports import class_summary
from orbitsift.streaming.sinks import StreamRun, append_to, refresh_derived_table


def track_class_summary(
    catalog: DataFrame, lines: DataFrame, target: str, every: str | None = None
) -> StreamRun:
    """Maintain the per-class summary, using the latest record for each updated body."""
    columns = ["id", "class", "h", "diameter"]

    def summarise(updated_df: DataFrame) -> DataFrame:
        unchanged_df = catalog.select(*columns).join(updated_df, "id", "left_anti")
        return class_summary(unchanged_df.unionByName(updated_df))

    updates = get_latest_records(
        sound_rows(lines).select(*columns, *RECENCY_COLUMNS)
    ).select(*columns)
    return refresh_derived_table(updates, ["id"], summarise, target, every)


def score_downloads(
    model: Transformer, lines: DataFrame, target: str, every: str | None = None
) -> StreamRun:
    """Append the label and the predicted visibility of every line that can be scored."""
    features_df = assemble_features(
        build_training_table(sound_rows(lines), keep=["line_id", "id"])
    )
    predictions = model.transform(features_df).select(
        "line_id", "id", VISIBILITY_LABEL, col("prediction").cast("int")
    )
    return append_to(predictions, target, every)
