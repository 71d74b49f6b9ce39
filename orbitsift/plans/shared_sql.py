"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The ``*_CTE`` and ``*_CTES`` constants hold common table expressions; the functions build SQL snippets.
"""

from orbitsift.schemas import CATALOG

CATALOG_COLUMNS = ", ".join(CATALOG.names)
NUMERIC_COLUMNS = [
    field.name for field in CATALOG if field.dataType.simpleString() != "string"
]


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast(trim({expr}) AS DOUBLE), NULL)"


def try_cast_integer(expr: str, sql_type: str = "INTEGER") -> str:
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), try_cast({expr} AS {sql_type}), NULL)"


def json_text(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '$.{path}')"


def json_string(doc: str, path: str) -> str:
    return f"if(json_type({doc}, '$.{path}') = 'VARCHAR', {json_text(doc, path)}, NULL)"


def json_hazard_flag(doc: str) -> str:
    path = "is_potentially_hazardous_asteroid"
    return f"if(json_type({doc}, '$.{path}') = 'BOOLEAN', {json_text(doc, path)} = 'true', NULL)"


def minute(expr: str) -> str:
    parsed_ts = f"try_strptime({expr}, '%Y-%b-%d %H:%M')"
    return f"if(strftime({parsed_ts}, '%Y-%b-%d %H:%M') = {expr}, {parsed_ts}, NULL)"


def utc_timestamp(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"


def json_object(expr: str) -> str:
    valid_json = f"if(json_valid({expr}), {expr}, NULL)"
    return f"if(json_type({valid_json}) = 'OBJECT', {expr}, NULL)"


def categorise_sql(source: str) -> str:
    return f"""
SELECT *,
  CASE WHEN h < 15 THEN 'Very Bright' WHEN h < 20 THEN 'Moderately Bright' ELSE 'Dim'
  END AS abs_mag_category,
  CASE substr(orbit_id, 1, 1) WHEN 'M' THEN 'Main Belt' WHEN 'O' THEN 'Outer Solar System'
    WHEN 'I' THEN 'Inner Solar System' ELSE 'Unknown'
  END AS orbit_class_category,
  CASE WHEN diameter < 1 THEN 'Small' WHEN diameter <= 10 THEN 'Medium'
    WHEN diameter > 10 THEN 'Large' ELSE 'Unknown'
  END AS size_category
FROM {source}"""


def _raw_field_sql(name: str) -> str:
    return f"fields[{CATALOG.names.index(name) + 1}]"


def _typed_field_sql(name: str) -> str:
    if name == "epoch_mjd":
        return try_cast_integer(_raw_field_sql(name))
    return (
        number(_raw_field_sql(name))
        if name in NUMERIC_COLUMNS
        else _raw_field_sql(name)
    )


_TYPED_FIELDS = ", ".join(
    f"{_typed_field_sql(name)} AS {name}" for name in CATALOG.names
)
_INVALID_NUMBER_CASES = " ".join(
    f"WHEN {_raw_field_sql(name)} IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for name in NUMERIC_COLUMNS
)

LINES_CTES = f"""
split_lines AS MATERIALIZED (
  SELECT line_id, file_name, line_no, {utc_timestamp("downloaded_at")} AS downloaded_at, line_text,
    list_transform(
      regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
      lambda f: nullif(
        if(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f), '')
    ) AS fields
  FROM catalog_lines WHERE line_no > 1
),
typed_lines AS (SELECT *, {_TYPED_FIELDS} FROM split_lines),
checked_lines AS (
  SELECT *, CASE {_INVALID_NUMBER_CASES} END AS first_bad,
    CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN len(fields) <> 18 THEN 'field_count'
      WHEN id IS NULL THEN 'missing_id' WHEN first_bad IS NOT NULL THEN 'bad_number'
    END AS reason
  FROM typed_lines
),
sound AS MATERIALIZED (SELECT * FROM checked_lines WHERE reason IS NULL),
newest AS (
  SELECT {CATALOG_COLUMNS} FROM sound
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY downloaded_at DESC, line_id DESC) = 1
),
refreshed AS (
  SELECT * FROM newest
  UNION ALL SELECT {CATALOG_COLUMNS} FROM small_bodies WHERE id NOT IN (SELECT id FROM newest)
)"""

_DIAMETER_PATH_PREFIX = "estimated_diameter.meters.estimated_diameter"

FEED_CTES = f"""
fetches AS MATERIALIZED (
  SELECT DISTINCT fetch_id, request_date, {utc_timestamp("fetched_at")} AS fetched_at, response,
    {json_object("response")} AS doc,
    coalesce(json_type(doc, '$.near_earth_objects') = 'OBJECT', false) AS usable
  FROM feed_documents
),
feed_keys AS (
  SELECT fetch_id, fetched_at, doc, unnest(json_keys(doc, '$.near_earth_objects')) AS day
  FROM fetches WHERE usable
),
feed_days AS MATERIALIZED (
  SELECT fetch_id, fetched_at, try_cast(day AS DATE) AS feed_date,
    json_extract(doc, '/near_earth_objects/' || day) AS listed
  FROM feed_keys WHERE CAST(feed_date AS VARCHAR) = day AND json_type(listed) = 'ARRAY'
),
feed_objects AS MATERIALIZED (
  SELECT * FROM (
    SELECT fetch_id, fetched_at, feed_date,
      CAST(unnest(range(CAST(json_array_length(listed) AS BIGINT))) AS INTEGER) AS object_no,
      unnest(json_extract(listed, '$[*]')) AS o
    FROM feed_days
  ) WHERE json_type(o) = 'OBJECT'
),
listings AS MATERIALIZED (
  SELECT fetched_at, fetch_id, feed_date, object_no, {json_string("o", "name")} AS asteroid_name,
    round_even(({number(json_text("o", f"{_DIAMETER_PATH_PREFIX}_min"))}
      + {number(json_text("o", f"{_DIAMETER_PATH_PREFIX}_max"))}) / 2, 0) AS estimated_diameter,
    {json_text("o", "close_approach_data[0].close_approach_date_full")}
      AS close_approach_date_time,
    {json_text("o", "close_approach_data[0].relative_velocity.kilometers_per_hour")}
      AS velocity_km_h,
    {json_text("o", "close_approach_data[0].miss_distance.kilometers")} AS distance_to_earth_km,
    {json_hazard_flag("o")} AS is_potentially_hazardous_asteroid
  FROM feed_objects
),
upcoming AS (SELECT * FROM listings WHERE feed_date - CAST(fetched_at AS DATE) BETWEEN 1 AND 10),
records AS MATERIALIZED (
  SELECT fetched_at, fetch_id, feed_date, object_no, asteroid_name, estimated_diameter,
    {minute("close_approach_date_time")} AS approach_ts,
    {number("velocity_km_h")} AS velocity_km_h,
    {number("distance_to_earth_km")} AS distance_to_earth_km,
    is_potentially_hazardous_asteroid
  FROM listings
)"""

MESSAGES_CTES = f"""
delivered AS MATERIALIZED (
  SELECT DISTINCT message_id, partition_no, offset_no, {utc_timestamp("sent_ts")} AS sent_ts,
    {utc_timestamp("arrival_ts")} AS arrival_ts, payload, {json_object("payload")} AS doc
  FROM approach_messages
),
decoded AS MATERIALIZED (
  SELECT message_id, arrival_ts, {json_string("doc", "asteroid_name")} AS asteroid_name,
    {number(json_text("doc", "estimated_diameter"))} AS estimated_diameter,
    {minute(json_text("doc", "close_approach_date_time"))} AS approach_ts,
    {number(json_text("doc", "velocity_km_h"))} AS velocity_km_h,
    {number(json_text("doc", "distance_to_earth_km"))} AS distance_to_earth_km,
    {json_hazard_flag("doc")} AS is_potentially_hazardous_asteroid
  FROM delivered
),
announced AS (
  SELECT *, CAST(approach_ts AS DATE) AS approach_date
  FROM decoded WHERE asteroid_name IS NOT NULL AND approach_ts IS NOT NULL
),
approaches AS (
  SELECT * FROM announced
  QUALIFY row_number() OVER (
    PARTITION BY asteroid_name, approach_ts ORDER BY arrival_ts DESC, message_id DESC) = 1
),
latest_by_name AS (
  SELECT * FROM decoded WHERE asteroid_name IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY asteroid_name ORDER BY arrival_ts DESC, message_id DESC) = 1
)"""

NAMED_BODIES_CTE = """
named_bodies AS (
  SELECT *, trim(full_name, ' ') AS asteroid_name,
    count(*) OVER (PARTITION BY trim(full_name, ' ')) AS matches
  FROM small_bodies
  QUALIFY row_number() OVER (PARTITION BY trim(full_name, ' ') ORDER BY id) = 1
)"""
