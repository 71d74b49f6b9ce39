"""Column expressions for size and magnitude calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log2, rint, sqrt, when

# Diameter in kilometres of a body with absolute magnitude 0 and albedo 1.
UNIT_DIAMETER_KM = 1329


def scaled_magnitude(h: Column) -> Column:
    """Divide magnitude by five, so that one unit corresponds to a factor of ten in diameter."""
    return h / 5


def photometric_diameter(h: Column, albedo: Column) -> Column:
    """Estimate the diameter in kilometres from absolute magnitude and albedo."""
    return UNIT_DIAMETER_KM / sqrt(albedo) * F.pow(10.0, -scaled_magnitude(h))


def midpoint_diameter(low: Column, high: Column) -> Column:
    """Return the mean of two bounds, rounded half to even to a whole number."""
    return rint((low + high) / 2)


def binary_exponent(value: Column) -> Column:
    """Return the integer n such that ``2^n <= value < 2^(n+1)``, for a positive value.

    Floating-point error can make ``floor(log2(value))`` off by one near a power of two, so this
    rounds to the nearest exponent and corrects it with an exact comparison.
    """
    exponent = rint(log2(value))
    return (
        when(value < F.pow(2.0, exponent), exponent - 1)
        .otherwise(exponent)
        .try_cast("int")
    )
