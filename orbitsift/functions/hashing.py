"""Deterministic, hash-based alternatives to random numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring


def unit_hash(key: Column, seed: int = 1) -> Column:
    """Hash the key and seed to a deterministic value in [0, 1).

    Unlike ``rand``, the result is stable across task retries and partitionings, and reproducible
    in any engine that supports MD5.
    """
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
