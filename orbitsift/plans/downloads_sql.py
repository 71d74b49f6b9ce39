"""DuckDB SQL reference queries for ``plans.downloads``."""

from orbitsift.plans.shared_sql import (
    CATALOG_COLUMNS,
    LINES_CTES,
    categorise_sql,
    try_cast_integer,
    number,
)
from orbitsift.schemas import CATALOG

CATALOG_LOAD_JOB = f"WITH {LINES_CTES} SELECT file_name, {CATALOG_COLUMNS} FROM sound"

CATALOG_LINE_REJECTS = f"""
WITH {LINES_CTES}
SELECT line_id, file_name, line_no, reason,
  if(reason = 'bad_number', first_bad, NULL) AS bad_column, line_text
FROM checked_lines WHERE reason IS NOT NULL
"""

_REPORT_ROW_QUERIES = {
    "neo": "SELECT id FROM sound",
    "largest_asteroids": "SELECT id FROM sound WHERE diameter IS NOT NULL LIMIT 10",
    "pha_avg_h": "SELECT DISTINCT pha, floor(epoch / 10) FROM sound WHERE h IS NOT NULL",
    "neo_group_set": f"""SELECT DISTINCT abs_mag_category, orbit_class_category, size_category
        FROM ({categorise_sql("sound")}) WHERE neo = 'Y'""",
    "perh_dist": "SELECT DISTINCT class FROM sound WHERE diameter > 1000 AND q < 0.5",
    "hazardous_asteroids": "SELECT id FROM sound WHERE pha = 'Y'",
    "close_hazardous_asteroids": "SELECT id FROM sound WHERE neo = 'Y'",
}

_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count, NULL AS percentage FROM ({query})"
    for name, query in _REPORT_ROW_QUERIES.items()
)

CATALOG_REPORT_JOB = f"""
WITH {LINES_CTES}, share AS (SELECT 100 * avg(if(neo = 'Y', 1, 0)) AS near FROM sound)
{_ROW_COUNTS}
UNION ALL SELECT 'neo_percent', NULL, near FROM share
UNION ALL SELECT 'not_neo_percent', NULL, 100 - near FROM share
"""

CATALOG_EXPLORE_JOB = f"""
WITH {LINES_CTES} SELECT class, avg(h) AS mean_h, max(diameter) AS max_diameter FROM sound GROUP BY class
"""

CATALOG_REFRESH_MERGE = f"""
WITH {LINES_CTES}, changed AS (SELECT * FROM newest EXCEPT SELECT {CATALOG_COLUMNS} FROM small_bodies)
SELECT *,
  CASE WHEN id NOT IN (SELECT id FROM small_bodies) THEN 'inserted'
    WHEN id IN (SELECT id FROM changed) THEN 'updated' ELSE 'unchanged'
  END AS change_kind
FROM refreshed
"""

CATALOG_HISTORY_JOB = f"""
WITH {LINES_CTES},
seen AS (
  SELECT {CATALOG_COLUMNS}, downloaded_at FROM sound
  QUALIFY line_id = max(line_id) OVER (PARTITION BY id, downloaded_at)
  UNION ALL SELECT {CATALOG_COLUMNS}, NULL FROM small_bodies
),
versions AS (
  FROM seen QUALIFY row({CATALOG_COLUMNS}) IS DISTINCT FROM
    lag(row({CATALOG_COLUMNS})) OVER (PARTITION BY id ORDER BY downloaded_at NULLS FIRST)
)
SELECT {CATALOG_COLUMNS}, CAST(row_number() OVER w AS INTEGER) AS version_no,
  downloaded_at AS valid_from, lead(downloaded_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY id ORDER BY downloaded_at NULLS FIRST)
"""

DOWNLOAD_DRIFT = f"""
WITH {LINES_CTES},
measured AS (
  SELECT CAST(downloaded_at AS DATE) AS download_date, true AS new, h, diameter, albedo, e
  FROM sound
  UNION ALL
  SELECT unnest((SELECT list(DISTINCT CAST(downloaded_at AS DATE)) FROM sound)), false,
    h, diameter, albedo, e
  FROM small_bodies
),
cells AS (
  SELECT download_date, new, unnest(['h', 'diameter', 'albedo', 'e']) AS column_name,
    unnest([h, diameter, albedo, e]) AS x
  FROM measured
),
shares AS (
  SELECT *, count(x) FILTER (new) OVER upto / nullif(count(x) FILTER (new) OVER side, 0)
    - count(x) FILTER (NOT new) OVER upto / nullif(count(x) FILTER (NOT new) OVER side, 0) AS gap
  FROM cells WINDOW side AS (PARTITION BY download_date, column_name), upto AS (side ORDER BY x)
)
SELECT download_date, column_name, count(x) FILTER (new) AS download_values,
  count(*) FILTER (new AND x IS NULL) AS download_nulls,
  count(x) FILTER (NOT new) AS stored_values, max(abs(gap)) AS ks_distance
FROM shares GROUP BY ALL
"""

CATALOG_HAZARD_CHANGES = f"""
WITH {LINES_CTES},
versions AS (
  SELECT line_id, id, downloaded_at, coalesce(pha = 'Y', false) AS hazardous, moid, h FROM sound
  UNION ALL SELECT NULL, id, NULL, coalesce(pha = 'Y', false), moid, h FROM small_bodies
)
SELECT line_id, id, downloaded_at, if(hazardous, 'raised', 'cleared') AS change_kind,
  lag(moid) OVER w AS old_moid, moid AS new_moid, lag(h) OVER w AS old_h, h AS new_h
FROM versions WINDOW w AS (PARTITION BY id ORDER BY downloaded_at NULLS FIRST, line_id)
QUALIFY hazardous <> lag(hazardous) OVER w
"""

CSV_INFERRED_TYPES = f"""
WITH {LINES_CTES},
cells AS (
  SELECT file_name, unnest({CATALOG.names}) AS column_name, unnest(fields) AS cell
  FROM split_lines WHERE len(fields) = 18
  UNION ALL
  SELECT file_name, unnest({CATALOG.names}), NULL
  FROM (SELECT DISTINCT file_name FROM catalog_lines)
)
SELECT file_name, column_name,
  CASE count(cell) WHEN 0 THEN 'string'
    WHEN count({try_cast_integer("cell")}) THEN 'int'
    WHEN count({try_cast_integer("cell", "BIGINT")}) THEN 'bigint'
    WHEN count({number("cell")}) THEN 'double' ELSE 'string'
  END AS inferred_type,
  count(cell) AS filled
FROM cells GROUP BY file_name, column_name
"""
