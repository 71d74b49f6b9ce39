"""DuckDB SQL reference queries for ``plans.catalog``."""

from orbitsift.plans.shared_sql import CATALOG_COLUMNS, NUMERIC_COLUMNS, categorise_sql
from orbitsift.schemas import CATALOG

_ALL_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in CATALOG.names)

ENRICH_CATALOG = categorise_sql("small_bodies")

BODY_OVERVIEW = "SELECT id, full_name, h, diameter FROM small_bodies"

NEAR_EARTH_BODIES = f"SELECT {CATALOG_COLUMNS} FROM small_bodies WHERE neo = 'Y'"

COMPLETE_BODIES = f"SELECT {CATALOG_COLUMNS} FROM small_bodies WHERE {_ALL_NOT_NULL}"

PREVIEW = f"SELECT {CATALOG_COLUMNS} FROM small_bodies ORDER BY id LIMIT 10"

CATALOG_DATABASE_EXPORT = f"SELECT {CATALOG_COLUMNS} FROM small_bodies"


def _rolling_albedo_sql(columns: str, partition_clause: str = "") -> str:
    return f"""
SELECT {columns}, avg(albedo) OVER w AS avg_albedo, stddev_samp(albedo) OVER w AS stddev_albedo
FROM small_bodies WHERE diameter IS NOT NULL
WINDOW w AS ({partition_clause} ORDER BY diameter DESC, id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


LARGEST_BODIES = (
    _rolling_albedo_sql("id, full_name, diameter, albedo")
    + "ORDER BY diameter DESC, id LIMIT 10"
)

ROLLING_ALBEDO_STATS = _rolling_albedo_sql("id, diameter, albedo")

ROLLING_ALBEDO_BY_CLASS = _rolling_albedo_sql(
    "id, class, diameter", "PARTITION BY class"
)

LARGEST_PER_CLASS = """
SELECT class,
  CAST(row_number() OVER (PARTITION BY class ORDER BY diameter DESC, id) AS INTEGER) AS size_rank,
  id, full_name, diameter, albedo
FROM small_bodies WHERE diameter IS NOT NULL QUALIFY size_rank <= 10
"""

MAGNITUDE_BY_HAZARD_EPOCH = """
SELECT pha, CAST(floor(epoch / 10) * 10 AS BIGINT) AS epoch_bucket, avg(h) AS avg_h
FROM small_bodies WHERE h IS NOT NULL GROUP BY ALL
"""

NEAR_EARTH_CATEGORY_PROFILE = f"""
SELECT abs_mag_category, orbit_class_category, size_category, avg(diameter) AS avg_diameter,
  avg(albedo) AS avg_albedo, avg(q) AS avg_perihelion_distance
FROM ({ENRICH_CATALOG}) WHERE neo = 'Y' GROUP BY ALL
"""

LARGE_SUNWARD_BY_CLASS = """
SELECT class, count(*) AS count FROM small_bodies WHERE diameter > 1000 AND q < 0.5 GROUP BY class
"""

HAZARDOUS_BY_MOID = """
SELECT row_number() OVER (ORDER BY moid NULLS FIRST, id) AS row_no,
  id, full_name, diameter, albedo, epoch, per, moid
FROM small_bodies WHERE pha = 'Y'
"""

NEAREST_TO_EPOCH = """
SELECT row_number() OVER (ORDER BY days NULLS FIRST, id) AS row_no,
  id, days AS time_to_closest_approach, full_name, diameter, albedo
FROM (SELECT *, abs(CAST(epoch_mjd AS DOUBLE) - 58484) AS days FROM small_bodies WHERE neo = 'Y')
"""

NEAR_EARTH_SHARE = """
SELECT count(*) AS bodies, count(*) FILTER (neo = 'Y') AS near_earth,
  100 * near_earth / nullif(bodies, 0) AS neo_percent, 100 - neo_percent AS not_neo_percent
FROM small_bodies
"""

CLASS_SUMMARY = """
SELECT class, count(*) AS bodies, avg(h) AS mean_h, max(diameter) AS max_diameter
FROM small_bodies GROUP BY class
"""

CATEGORY_CUBE = f"""
SELECT coalesce(c.abs_mag_category, 'All') AS abs_mag_category,
  coalesce(c.orbit_class_category, 'All') AS orbit_class_category,
  coalesce(c.size_category, 'All') AS size_category,
  count(*) AS bodies, count(*) FILTER (neo = 'Y') AS near_earth,
  count(*) FILTER (pha = 'Y') AS hazardous, avg(diameter) AS avg_diameter
FROM ({ENRICH_CATALOG}) c
GROUP BY CUBE (c.abs_mag_category, c.orbit_class_category, c.size_category) HAVING count(*) > 0
"""

SIZE_FREQUENCY_DISTRIBUTION = """
SELECT *,
  CAST(sum(bodies) OVER (PARTITION BY class ORDER BY diameter DESC) AS BIGINT) AS bodies_at_least,
  bodies_at_least / sum(bodies) OVER (PARTITION BY class) AS share_at_least
FROM (SELECT class, diameter, count(*) AS bodies FROM small_bodies WHERE diameter > 0 GROUP BY ALL)
"""

DIAMETER_FROM_MAGNITUDE = """
WITH medians AS (
  SELECT class, median(albedo) AS middle FROM small_bodies WHERE albedo > 0 GROUP BY class
)
SELECT id, if(albedo > 0, albedo, middle) AS albedo_used, coalesce(albedo > 0, false) AS own_albedo,
  1329 / sqrt(albedo_used) * pow(10, -h / 5) AS estimated_diameter_km
FROM small_bodies b LEFT JOIN medians m ON b.class IS NOT DISTINCT FROM m.class
WHERE diameter IS NULL AND h IS NOT NULL
"""

DIAMETER_ECCENTRICITY_GRID = """
SELECT CAST(n AS INTEGER) AS diameter_bin, CAST(floor(32 * e) AS BIGINT) AS e_bin,
  count(*) AS bodies, count(*) FILTER (pha = 'Y') AS hazardous
FROM (
  SELECT *, floor(log2(diameter)) + unnest([-1, 0, 1]) AS n
  FROM small_bodies WHERE diameter > 0 AND e IS NOT NULL
)
WHERE pow(2, n) <= diameter AND diameter < pow(2, n + 1) GROUP BY ALL
"""


def _column_profile_sql(name: str) -> str:
    numeric_expr = f"CAST({name if name in NUMERIC_COLUMNS else 'NULL'} AS DOUBLE)"
    string_expr = f"CAST({'NULL' if name in NUMERIC_COLUMNS else name} AS VARCHAR)"
    return f"""
SELECT '{name}' AS column_name, '{CATALOG[name].dataType.simpleString()}' AS data_type,
  count({name}) AS non_null_count, count(*) - count({name}) AS null_count,
  min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value,
  stddev_samp({numeric_expr}) AS stddev_value, min({string_expr}) AS min_text, max({string_expr}) AS max_text
FROM small_bodies
"""


COLUMN_PROFILE = "UNION ALL".join(map(_column_profile_sql, CATALOG.names))

RETAINED_ROW_COUNT = " UNION ALL ".join(
    f"""SELECT '{name}' AS filter_name, count(*) AS total_rows,
      count(*) FILTER ({predicate}) AS kept_rows, total_rows - kept_rows AS dropped_rows
    FROM small_bodies"""
    for name, predicate in {
        "training": "h + epoch + diameter + diameter_sigma IS NOT NULL",
        "clustering": "diameter + e IS NOT NULL",
        "all_columns": _ALL_NOT_NULL,
    }.items()
)

ORBIT_SOLUTION_PROFILE = """
WITH labels AS (
  SELECT orbit_id, count(*) AS bodies, count(DISTINCT class) AS classes, median(h) AS median_h
  FROM small_bodies GROUP BY orbit_id
),
tops AS (
  SELECT orbit_id, class, count(*) AS n FROM small_bodies WHERE class IS NOT NULL
  GROUP BY orbit_id, class
  QUALIFY row_number() OVER (PARTITION BY orbit_id ORDER BY n DESC, class) = 1
)
SELECT l.orbit_id, bodies, classes, class AS top_class, n / bodies AS top_class_share, median_h
FROM labels l LEFT JOIN tops t ON l.orbit_id IS NOT DISTINCT FROM t.orbit_id
"""

CATALOG_QUALITY_AUDIT = """
SELECT id, 'bad_flag' AS rule_name FROM small_bodies
  WHERE neo NOT IN ('Y', 'N') OR pha NOT IN ('Y', 'N')
UNION ALL SELECT id, 'hazard_not_near' FROM small_bodies WHERE pha = 'Y' AND neo = 'N'
UNION ALL SELECT id, 'bad_diameter' FROM small_bodies WHERE diameter <= 0
UNION ALL SELECT id, 'bad_albedo' FROM small_bodies WHERE albedo < 0 OR albedo > 1
UNION ALL SELECT id, 'wide_sigma' FROM small_bodies WHERE diameter_sigma > diameter
UNION ALL SELECT id, 'shared_name' FROM small_bodies WHERE full_name IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY trim(full_name, ' ')) > 1
"""

_PREVIEWS = {
    "neo": (ENRICH_CATALOG, "id"),
    "largest_asteroids": (LARGEST_BODIES, "diameter DESC, id"),
    "pha_avg_h": (
        MAGNITUDE_BY_HAZARD_EPOCH,
        "pha NULLS FIRST, epoch_bucket NULLS FIRST",
    ),
    "neo_group_set": (
        NEAR_EARTH_CATEGORY_PROFILE,
        "abs_mag_category, orbit_class_category, size_category",
    ),
    "perh_dist": (LARGE_SUNWARD_BY_CLASS, "class NULLS FIRST"),
    "hazardous_asteroids": (HAZARDOUS_BY_MOID, "row_no"),
    "close_hazardous_asteroids": (NEAREST_TO_EPOCH, "row_no"),
}

_PREVIEW_CELLS = " UNION ALL ".join(
    f"""FROM (UNPIVOT (
      SELECT '{name}' AS report,
        CAST(row_number() OVER (ORDER BY {order_by}) AS INTEGER) AS preview_no,
        count(*) OVER () AS report_rows, [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)]
      FROM ({query}) QUALIFY preview_no <= 20
    ) ON COLUMNS(* EXCLUDE (report, preview_no, report_rows)) INTO NAME column_name VALUE cell)"""
    for name, (query, order_by) in _PREVIEWS.items()
)

REPORT_PREVIEW_JOB = f"""
SELECT report, preview_no, column_name, if(cell[1] = 'VARCHAR', cell[2], NULL) AS text_value,
  CAST(if(cell[1] = 'VARCHAR', NULL, cell[2]) AS DOUBLE) AS number_value, report_rows
FROM ({_PREVIEW_CELLS})
"""
