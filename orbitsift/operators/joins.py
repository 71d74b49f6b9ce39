"""Salted joins for data with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, struct, xxhash64

MAX_SALT_BUCKETS = 1000
SAMPLE_FRACTION = 0.05


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "left",
    typical: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``dim_df``, which has one row per key, using null-safe equality.

    A first pass detects, in bounded memory, the hot keys that could overload a task. Their fact
    rows are salted by the column ``spread_by``, which should be nearly unique, and only their
    dimension rows are replicated to every salt bucket. AQE skew join handling is not enough here:
    it does not apply when one side comes directly from an aggregate, or in a stateful stream.

    If ``typical`` is given, hot keys are detected from these representative rows instead. It is
    required when ``fact_df`` is a stream.
    """
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(4 * num_partitions, MAX_SALT_BUCKETS)
    # Wrapping the key in a struct makes the join null-safe; the hash speeds up sorting.
    join_columns = {"_hash": xxhash64(join_key), "_key": struct(join_key)}
    hashes_df = (fact_df if typical is None else typical).select(
        join_columns["_hash"].alias("_hash")
    )
    # A single task merges all partition summaries, so repartition to avoid one per input file.
    # Only a sample of the hashes is shuffled, and the scan keeps its full parallelism.
    sample_df = hashes_df.sample(SAMPLE_FRACTION, seed=1).repartition(
        min(num_partitions, MAX_SALT_BUCKETS)
    )
    hot_hashes = sample_df.freqItems(["_hash"], support=1 / num_salts).first()[0]
    fact_df = fact_df.withColumns(join_columns)
    dim_df = dim_df.withColumns(join_columns).drop(join_key)
    hash_literals = ", ".join(f"{value}L" for value in hot_hashes)
    salts_per_key = (
        expr(f"if(_hash IN ({hash_literals}), {num_salts}, 1)")
        if hot_hashes
        else lit(1)
    )

    salted_df = fact_df.withColumn("_salt", pmod(F.hash(spread_by), salts_per_key))
    replicated_df = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*join_columns, "_salt"], how).drop(
        *join_columns, "_salt"
    )
