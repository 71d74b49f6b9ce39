"""DuckDB SQL reference queries for ``plans.messages``."""

from orbitsift.plans.shared_sql import (
    FEED_CTES,
    LINES_CTES,
    MESSAGES_CTES,
    NAMED_BODIES_CTE,
    number,
    utc_timestamp,
)

DECODE_MESSAGES = f"WITH {MESSAGES_CTES} SELECT * FROM decoded"

DECODE_DELIMITED = f"""
SELECT DISTINCT message_id, {utc_timestamp("arrival_ts")} AS arrival_ts,
  {number("string_split(payload, ',')[3]")} AS estimated_diameter
FROM legacy_messages
"""

TOPIC_DELIVERY_AUDIT = """
SELECT partition_no, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
  min(offset_no) AS first_offset, max(offset_no) AS last_offset,
  last_offset - first_offset + 1 - count(DISTINCT offset_no) AS missing_offsets,
  count(*) FILTER (step > 1) AS offset_gaps,
  count(DISTINCT message_id) FILTER (epoch_us(arrival_ts) - epoch_us(sent_ts) > 600000000)
    AS late_messages
FROM (
  SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) AS step
  FROM approach_messages
)
GROUP BY partition_no
"""

DAILY_APPROACH_DIGEST = f"""
WITH {MESSAGES_CTES}
SELECT approach_date, count(*) AS approaches,
  count(*) FILTER (is_potentially_hazardous_asteroid) AS hazardous,
  count(*) FILTER (estimated_diameter >= 1000) AS large, avg(estimated_diameter) AS avg_diameter,
  min(distance_to_earth_km) AS min_distance_km, max(velocity_km_h) AS max_velocity_km_h
FROM approaches GROUP BY approach_date
"""

CLOSEST_APPROACHES_PER_DAY = f"""
WITH {MESSAGES_CTES}
SELECT approach_date,
  CAST(row_number() OVER (
    PARTITION BY approach_date ORDER BY distance_to_earth_km, approach_ts, asteroid_name
  ) AS INTEGER) AS distance_rank,
  asteroid_name, approach_ts, distance_to_earth_km, estimated_diameter
FROM approaches WHERE distance_to_earth_km IS NOT NULL QUALIFY distance_rank <= 10
"""

BODY_APPROACH_HISTORY = f"""
WITH {MESSAGES_CTES}
SELECT asteroid_name, approach_ts, row_number() OVER w AS approach_no,
  date_diff('minute', lag(approach_ts) OVER w, approach_ts) AS minutes_since_previous,
  distance_to_earth_km,
  distance_to_earth_km IS NOT NULL AND coalesce(distance_to_earth_km < min(distance_to_earth_km)
    OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_record
FROM approaches WINDOW w AS (PARTITION BY asteroid_name ORDER BY approach_ts)
"""

APPROACH_CATALOG_AGREEMENT = f"""
WITH {MESSAGES_CTES}, {NAMED_BODIES_CTE}
SELECT asteroid_name, estimated_diameter, coalesce(matches, 0) AS matches, id, class,
  if(diameter > 0, estimated_diameter / (1000 * diameter), NULL) AS diameter_ratio,
  if(pha IN ('Y', 'N'), is_potentially_hazardous_asteroid = (pha = 'Y'), NULL) AS hazard_agrees
FROM latest_by_name LEFT JOIN named_bodies USING (asteroid_name)
"""

CATALOG_AT_ARRIVAL = f"""
WITH {MESSAGES_CTES}, {NAMED_BODIES_CTE}, {LINES_CTES},
versions AS (
  SELECT * FROM sound
  QUALIFY row_number() OVER (PARTITION BY id, downloaded_at ORDER BY line_id DESC) = 1
)
SELECT message_id, arrival_ts, b.id, downloaded_at, if(line_id IS NULL, b.pha, v.pha) AS pha,
  if(line_id IS NULL, b.moid, v.moid) AS moid
FROM decoded JOIN named_bodies b USING (asteroid_name)
  ASOF LEFT JOIN versions v ON b.id = v.id AND arrival_ts >= downloaded_at
"""

HAZARD_WATCHLIST = f"""
WITH {MESSAGES_CTES},
next_ones AS (
  SELECT *, count(*) OVER (PARTITION BY asteroid_name) AS n
  FROM approaches WHERE approach_ts >= TIMESTAMP '2024-02-01'
  QUALIFY row_number() OVER (PARTITION BY asteroid_name ORDER BY approach_ts) = 1
)
SELECT id, full_name, moid, coalesce(n, 0) AS upcoming, approach_ts AS next_approach_ts,
  distance_to_earth_km AS next_distance_km
FROM small_bodies LEFT JOIN next_ones ON asteroid_name = trim(full_name, ' ') WHERE pha = 'Y'
"""

FEED_TOPIC_RECONCILIATION = f"""
WITH {FEED_CTES}, {MESSAGES_CTES},
in_feed AS (
  SELECT DISTINCT asteroid_name, approach_ts, true AS listed
  FROM records WHERE asteroid_name IS NOT NULL AND approach_ts IS NOT NULL
)
SELECT CAST(approach_ts AS DATE) AS approach_date,
  count(*) FILTER (listed AND message_id IS NOT NULL) AS in_both,
  count(*) FILTER (message_id IS NULL) AS feed_only, count(*) FILTER (listed IS NULL) AS topic_only
FROM in_feed FULL JOIN approaches USING (asteroid_name, approach_ts) GROUP BY 1
"""

FREQUENT_BODIES = f"""
WITH {MESSAGES_CTES}
SELECT asteroid_name, count(*) AS messages, CAST(sum(count(*)) OVER () AS BIGINT) AS total_messages
FROM decoded WHERE asteroid_name IS NOT NULL GROUP BY asteroid_name
QUALIFY 500 * messages >= total_messages
"""
