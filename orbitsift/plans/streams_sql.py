"""DuckDB SQL reference queries for the final sink contents of ``plans.streams``."""

from orbitsift.plans import shared_sql as sql
from orbitsift.plans.messages_sql import DECODE_DELIMITED
from orbitsift.plans.shared_sql import (
    FEED_CTES,
    LINES_CTES,
    MESSAGES_CTES,
    NAMED_BODIES_CTE,
)


def _window_mean_sql(source: str, start: str) -> str:
    return f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS messages,
  avg(estimated_diameter) AS avg_diameter
FROM (SELECT {start} AS window_start, estimated_diameter FROM {source})
WHERE estimated_diameter >= 1000 AND window_start IS NOT NULL GROUP BY window_start
"""


def _tumbling_mean_sql(source: str, time: str) -> str:
    return _window_mean_sql(source, f"time_bucket(INTERVAL 5 MINUTE, {time})")


FEED_PUBLISH_JOB = f"""
WITH {FEED_CTES} SELECT * EXCLUDE (fetched_at, fetch_id, feed_date, object_no) FROM upcoming
"""

FEED_TO_MONITOR_JOB = f"WITH {FEED_CTES} {_tumbling_mean_sql('upcoming', 'fetched_at')}"

STREAM_FEED_UPSERT = f"""
WITH {FEED_CTES}
SELECT * EXCLUDE (fetched_at, fetch_id, feed_date, object_no), fetch_id
FROM records WHERE asteroid_name IS NOT NULL AND approach_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asteroid_name, approach_ts
  ORDER BY fetched_at DESC, fetch_id DESC, feed_date DESC, object_no DESC) = 1
"""

MESSAGE_CONSUME_JOB = (
    f"WITH {MESSAGES_CTES} SELECT * EXCLUDE (sent_ts, doc) FROM delivered"
)

LARGE_APPROACHES = (
    f"WITH {MESSAGES_CTES} SELECT * FROM decoded WHERE estimated_diameter >= 1000"
)

LARGE_APPROACH_MONITOR_JOB = (
    f"WITH {MESSAGES_CTES} {_tumbling_mean_sql('decoded', 'arrival_ts')}"
)

SLIDING_MEAN_DIAMETER = f"""
WITH {MESSAGES_CTES}
{_window_mean_sql("decoded", "date_trunc('minute', arrival_ts) - to_minutes(unnest(range(5)))")}
"""

APPROACH_TIME_WINDOWS = (
    f"WITH {MESSAGES_CTES} {_tumbling_mean_sql('decoded', 'approach_ts')}"
)

# A static table is processed as a single micro-batch, so no messages are dropped as late data.
WATERMARKED_WINDOW_MEAN = f"""
WITH {MESSAGES_CTES},
used AS (
  SELECT sent_ts, estimated_diameter FROM decoded JOIN delivered USING (message_id)
  WHERE estimated_diameter >= 1000
)
SELECT * FROM ({_tumbling_mean_sql("used", "sent_ts")})
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(sent_ts) FROM used)
"""

LEGACY_WINDOW_MEAN = _tumbling_mean_sql(f"({DECODE_DELIMITED})", "arrival_ts")

STREAM_BODY_STATUS = f"""
WITH {MESSAGES_CTES}
SELECT asteroid_name, count(*) AS messages, min(d.arrival_ts) AS first_arrival_ts,
  max(d.arrival_ts) AS last_arrival_ts, l.estimated_diameter, l.approach_ts,
  min(d.distance_to_earth_km) AS min_distance_km,
  coalesce(bool_or(d.is_potentially_hazardous_asteroid), false) AS ever_hazardous
FROM decoded d JOIN latest_by_name l USING (asteroid_name) GROUP BY ALL
"""

STREAM_HAZARD_ALERTS = f"""
WITH {MESSAGES_CTES}, {NAMED_BODIES_CTE}
SELECT message_id, asteroid_name, approach_ts, distance_to_earth_km,
  CASE WHEN is_potentially_hazardous_asteroid AND pha = 'Y' THEN 'both'
    WHEN pha = 'Y' THEN 'catalog' ELSE 'feed'
  END AS flagged_by,
  id, class, moid
FROM decoded LEFT JOIN named_bodies USING (asteroid_name)
WHERE is_potentially_hazardous_asteroid OR pha = 'Y'
"""

STREAM_MESSAGE_QUARANTINE = f"""
WITH {MESSAGES_CTES}
SELECT message_id,
  CASE WHEN doc IS NULL THEN 'not_json' WHEN asteroid_name IS NULL THEN 'bad_name'
    WHEN estimated_diameter IS NULL THEN 'bad_diameter' WHEN approach_ts IS NULL THEN 'bad_time'
    WHEN velocity_km_h IS NULL THEN 'bad_velocity'
    WHEN distance_to_earth_km IS NULL THEN 'bad_distance'
    WHEN is_potentially_hazardous_asteroid IS NULL THEN 'bad_flag'
  END AS reason,
  payload
FROM decoded JOIN delivered USING (message_id) WHERE reason IS NOT NULL
"""

STREAM_ARRIVAL_BURSTS = f"""
WITH {MESSAGES_CTES},
marked AS (
  SELECT partition_no, message_id, arrival_ts,
    if(arrival_ts > lag(arrival_ts) OVER w + INTERVAL 5 MINUTE, 1, 0) AS starts
  FROM delivered WINDOW w AS (PARTITION BY partition_no ORDER BY arrival_ts, message_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY partition_no ORDER BY arrival_ts, message_id) AS burst
  FROM marked
)
SELECT partition_no, min(arrival_ts) AS burst_start, max(arrival_ts) AS burst_end,
  count(*) AS messages
FROM numbered GROUP BY partition_no, burst
"""

STREAM_CLASS_SUMMARY_REFRESH = f"""
WITH {LINES_CTES}
SELECT class, count(*) AS bodies, avg(h) AS mean_h, max(diameter) AS max_diameter
FROM refreshed GROUP BY class
"""


def _json_or_csv_field_sql(json_key: str, place: int) -> str:
    return f"if(doc IS NULL, fields[{place}], {sql.json_text('doc', json_key)})"


LEGACY_MIGRATION_JOB = f"""
SELECT message_id, {sql.utc_timestamp("arrival_ts")} AS arrival_ts,
  if(doc IS NULL, nullif(array_to_string(fields[:-6], ','), ''),
    {sql.json_string("doc", "asteroid_name")}) AS asteroid_name,
  {sql.number(_json_or_csv_field_sql("estimated_diameter", -4))} AS estimated_diameter,
  {sql.minute(_json_or_csv_field_sql("close_approach_date_time", -5))} AS approach_ts,
  {sql.number(_json_or_csv_field_sql("velocity_km_h", -3))} AS velocity_km_h,
  {sql.number(_json_or_csv_field_sql("distance_to_earth_km", -2))} AS distance_to_earth_km,
  if(doc IS NULL, CASE fields[-1] WHEN 'True' THEN true WHEN 'False' THEN false END,
    {sql.json_hazard_flag("doc")}) AS is_potentially_hazardous_asteroid
FROM (
  SELECT DISTINCT *, {sql.json_object("payload")} AS doc, string_split(payload, ',') AS fields
  FROM legacy_messages
)
WHERE doc IS NOT NULL OR len(fields) >= 6
"""
