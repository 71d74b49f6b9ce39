"""Column expressions for categorising and labelling bodies."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Maps the first letter of an orbit solution label to its orbit category.
ORBIT_CATEGORIES = {
    "M": "Main Belt",
    "O": "Outer Solar System",
    "I": "Inner Solar System",
}

# The four size bands used for clustering, and their diameter thresholds in kilometres.
SIZE_BANDS = ("Small", "Medium", "Large", "X-Large")
SIZE_BAND_THRESHOLDS = (1, 5, 10)

# Minimum albedo for a body to count as visible.
VISIBLE_ALBEDO_THRESHOLD = 0.25


def is_flagged(flag: Column) -> Column:
    """Return true if the flag is exactly ``Y``, and false for anything else, including null."""
    return flag.eqNullSafe("Y")


def is_valid_flag(flag: Column) -> Column:
    """Return whether the flag is exactly ``Y`` or ``N``, or null if the flag is null."""
    return flag.isin("Y", "N")


def magnitude_category(h: Column, cuts: tuple[float, float] = (15, 20)) -> Column:
    """Bucket absolute magnitude into brightness categories. Null maps to ``Dim``."""
    bright_threshold, moderate_threshold = cuts
    return (
        when(h < bright_threshold, "Very Bright")
        .when(h < moderate_threshold, "Moderately Bright")
        .otherwise("Dim")
    )


def orbit_category(label: Column) -> Column:
    """Map a label's first letter to a solar system region (case-sensitive, no trimming)."""
    matches = [
        when(label.startswith(letter), name)
        for letter, name in ORBIT_CATEGORIES.items()
    ]
    return coalesce(*matches, lit("Unknown"))


def size_category(diameter: Column) -> Column:
    """Bucket diameter into the three size categories for reports. Exactly 10 km is ``Medium``."""
    return (
        when(diameter.isNull(), "Unknown")
        .when(diameter < 1, "Small")
        .when(diameter <= 10, "Medium")
        .otherwise("Large")
    )


def size_category_fine(diameter: Column) -> Column:
    """Bucket diameter into the four size bands for clustering. Exactly 10 km is ``X-Large``."""
    band = when(diameter.isNull(), "Unknown")
    for name, threshold in zip(SIZE_BANDS, SIZE_BAND_THRESHOLDS):
        band = band.when(diameter < threshold, name)
    return band.otherwise(SIZE_BANDS[-1])


def visibility_label(albedo: Column, cut: float = VISIBLE_ALBEDO_THRESHOLD) -> Column:
    """Return 1 if the albedo meets the visibility threshold, otherwise 0."""
    return when(albedo >= cut, 1).otherwise(0)


def brightness_label(albedo: Column, cut: float = VISIBLE_ALBEDO_THRESHOLD) -> Column:
    """Return the visibility label as a human-readable string."""
    return when(albedo >= cut, "Moderately Bright").otherwise("Can't be seen")


def derive_hazard_flag(
    moid: Column, h: Column, max_moid: float = 0.05, max_h: float = 22
) -> Column:
    """Derive the ``Y``/``N`` hazard flag from the standard MOID and absolute magnitude criteria."""
    return when((moid <= max_moid) & (h <= max_h), "Y").otherwise("N")
