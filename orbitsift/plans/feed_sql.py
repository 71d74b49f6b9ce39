"""DuckDB SQL reference queries for ``plans.feed``."""

from orbitsift.plans.shared_sql import FEED_CTES, json_string, json_text, minute, number

APPROACH_RECORDS = f"WITH {FEED_CTES} SELECT * EXCLUDE (fetched_at) FROM records"

UPCOMING_LISTINGS = f"WITH {FEED_CTES} SELECT * FROM upcoming"

ALL_LISTED_APPROACHES = f"""
WITH {FEED_CTES},
entries AS (
  SELECT *, generate_subscripts(items, 1) - 1 AS place, unnest(items) AS item
  FROM (SELECT *, json_extract(o, '$.close_approach_data[*]') AS items FROM feed_objects)
),
typed AS (
  SELECT fetch_id, feed_date, object_no, CAST(place AS INTEGER) AS approach_no,
    {json_string("o", "name")} AS asteroid_name,
    {minute(json_text("item", "close_approach_date_full"))} AS approach_ts,
    {number(json_text("item", "relative_velocity.kilometers_per_hour"))} AS velocity_km_h,
    {number(json_text("item", "miss_distance.kilometers"))} AS distance_to_earth_km
  FROM entries
)
SELECT *, distance_to_earth_km IS NOT NULL AND row_number() OVER (
  PARTITION BY fetch_id, feed_date, object_no ORDER BY distance_to_earth_km NULLS LAST, approach_no
) = 1 AS is_closest
FROM typed
"""

FEED_DOCUMENT_AUDIT = f"""
WITH {FEED_CTES},
day_counts AS (SELECT fetch_id, count(*) AS days FROM feed_days GROUP BY fetch_id),
object_counts AS (
  SELECT fetch_id, count(*) AS listed,
    count(*) FILTER (coalesce(json_array_length(o, '$.close_approach_data'), 0) = 0) AS bare
  FROM feed_objects GROUP BY fetch_id
)
SELECT fetch_id, request_date,
  CASE WHEN response IS NULL THEN 'no_response' WHEN doc IS NULL THEN 'not_json'
    WHEN usable THEN 'usable' ELSE 'no_feed'
  END AS status,
  CAST(if(usable, coalesce(days, 0), NULL) AS INTEGER) AS dates,
  if(usable, coalesce(listed, 0), NULL) AS objects,
  if(usable, coalesce(bare, 0), NULL) AS without_approach,
  if(usable, coalesce({number(json_text("doc", "element_count"))} = objects, false), NULL)
    AS count_matches
FROM fetches LEFT JOIN day_counts USING (fetch_id) LEFT JOIN object_counts USING (fetch_id)
"""

FEED_DAY_COVERAGE = f"""
WITH {FEED_CTES},
calendar AS (
  SELECT CAST(unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY)) AS DATE)
    AS request_date
  FROM fetches
)
SELECT request_date, count(fetch_id) AS fetches, count(*) FILTER (usable) AS usable_fetches,
  max(fetched_at) FILTER (usable) AS last_usable_at
FROM calendar LEFT JOIN fetches USING (request_date) GROUP BY request_date
"""

TEN_DAY_OUTLOOK = f"""
WITH {FEED_CTES},
calendar AS (SELECT DATE '2024-01-05' + CAST(range AS INTEGER) AS feed_date FROM range(1, 11))
SELECT feed_date, count(fetch_id) AS listings, count(DISTINCT asteroid_name) AS bodies,
  count(DISTINCT asteroid_name) FILTER (is_potentially_hazardous_asteroid) AS hazardous_bodies,
  min(distance_to_earth_km) AS min_distance_km
FROM calendar LEFT JOIN records USING (feed_date) GROUP BY feed_date
"""

APPROACH_FORECAST_REVISIONS = f"""
WITH {FEED_CTES},
series AS (
  SELECT asteroid_name, approach_ts,
    list(distance_to_earth_km ORDER BY fetched_at, fetch_id, feed_date, object_no) AS km
  FROM records
  WHERE asteroid_name IS NOT NULL AND approach_ts IS NOT NULL AND distance_to_earth_km IS NOT NULL
  GROUP BY ALL
)
SELECT asteroid_name, approach_ts, len(km) AS forecasts,
  len(list_filter(range(1, len(km)), lambda n: km[n] <> km[n + 1])) AS revisions,
  km[1] AS first_distance_km, km[-1] AS last_distance_km,
  list_min(km) AS min_distance_km, list_max(km) AS max_distance_km
FROM series WHERE list_min(km) < list_max(km)
"""

FORECAST_ERROR_BY_LEAD_TIME = f"""
WITH {FEED_CTES},
earlier AS (
  SELECT CAST(CAST(approach_ts AS DATE) - CAST(fetched_at AS DATE) AS INTEGER) AS days_ahead,
    abs(distance_to_earth_km - first_value(distance_to_earth_km) OVER w) AS error_km
  FROM records
  WHERE asteroid_name IS NOT NULL AND approach_ts IS NOT NULL AND distance_to_earth_km IS NOT NULL
  WINDOW w AS (PARTITION BY asteroid_name, approach_ts
    ORDER BY fetched_at DESC, fetch_id DESC, feed_date DESC, object_no DESC)
  QUALIFY row_number() OVER w > 1
)
SELECT days_ahead, count(*) AS forecasts, count(*) FILTER (error_km > 0) AS revised,
  avg(error_km) AS mean_error_km, max(error_km) AS max_error_km
FROM earlier GROUP BY days_ahead
"""
