"""DuckDB reference queries that provide the expected results for the position feed tests."""

from tablewright.plans.duckdb_sql import strip_sql


def _haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({lat_b} - {lat_a}) / 2) ^ 2
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * sin(radians({lon_b} - {lon_a}) / 2) ^ 2)))"""


VALID_POSITIONS = r"""
    SELECT poll_id, satellite_id, landed_at, try_cast(second AS BIGINT) AS event_second,
        try_cast(lat AS DOUBLE) AS latitude, try_cast(lon AS DOUBLE) AS longitude,
        try_cast(lat AS DECIMAL(9,6)) AS iss_latitude,
        try_cast(lon AS DECIMAL(9,6)) AS iss_longitude
    FROM (
        SELECT *, (answer -> '$.timestamp')::VARCHAR AS second,
            answer ->> '$.iss_position.latitude' AS lat,
            answer ->> '$.iss_position.longitude' AS lon
        FROM (SELECT *, IF(json_valid(payload), payload, NULL) AS answer FROM position_feed))
    WHERE regexp_full_match(second, '[0-9]{1,10}')
        AND regexp_full_match(lat || ',' || lon, '[-+.0-9eE]+,[-+.0-9eE]+')
        AND abs(latitude) <= 90 AND abs(longitude) <= 180"""

_POSITIONS = (
    f"SELECT *, make_timestamp(event_second * 1000000) AS t FROM ({VALID_POSITIONS})"
)

_GEOCODED_POSITIONS = f"""
    SELECT p.*, line_no, country_name AS country, {strip_sql("continent")} AS continent, distance_km
    FROM ({_POSITIONS}) p LEFT JOIN (
        SELECT poll_id, min(km) AS distance_km, min([km, line_no])[2]::BIGINT AS line_no FROM (
            SELECT poll_id, line_no, {_haversine_km("p.latitude", "p.longitude", "c.latitude", "c.longitude")}
                AS km
            FROM ({_POSITIONS}) p, country_points c)
        WHERE km < 9999 GROUP BY poll_id
    ) USING (poll_id) LEFT JOIN country_points USING (line_no)"""

_FIRST_POLL_FILTER = (
    "QUALIFY row_number() OVER (PARTITION BY satellite_id, t ORDER BY poll_id) = 1"
)
_TRACK_WINDOW = "WINDOW w AS (PARTITION BY satellite_id ORDER BY t, poll_id)"
_GAP_SECONDS = "event_second - lag(event_second) OVER w"

NEAREST_COUNTRIES = f"""
    SELECT poll_id, latitude, longitude, country, continent, distance_km FROM ({_GEOCODED_POSITIONS})"""

# The position log, excluding the job's processing timestamp.
POSITION_LOG = f"""
    SELECT poll_id, satellite_id, country, continent, distance_km::DECIMAL(6,1) AS distance,
        iss_latitude, iss_longitude, t AS event_timestamp
    FROM ({_GEOCODED_POSITIONS})"""

CONTINENT_ALERTS = f"""
    SELECT poll_id, satellite_id, 'continent_' || continent AS route,
        'ISS is closest to ' || continent AS message
    FROM ({_GEOCODED_POSITIONS}) WHERE line_no IS NOT NULL"""

HOURLY_COUNTS = f"""
    SELECT date_trunc('hour', t) AS hour_start, continent, count(*) AS position_count,
        min(distance_km) AS closest_km
    FROM ({_GEOCODED_POSITIONS}) GROUP BY ALL"""

DISTINCT_POSITIONS = f"""
    SELECT DISTINCT satellite_id, t AS event_timestamp, iss_latitude AS latitude,
        iss_longitude AS longitude
    FROM ({_POSITIONS})"""

TRACKING_SESSIONS = f"""
    SELECT satellite_id, min(t) AS first_seen, max(t) AS last_seen, count(*) AS poll_count FROM (
        SELECT *, count(*) FILTER (starts) OVER w AS session FROM (
            SELECT *, {_GAP_SECONDS} > 300 AS starts FROM ({_POSITIONS}) {_TRACK_WINDOW})
        {_TRACK_WINDOW})
    GROUP BY satellite_id, session"""

POSITION_FEED_QUALITY = f"""
    SELECT f.satellite_id, f.landed_at::DATE AS landed_on, count(*) AS poll_count,
        count(*) FILTER (t IS NULL) AS unusable_count, count(*) FILTER (repeats) AS repeated_count,
        count(*) FILTER (delay > 60) AS late_count, max(delay) AS max_delay_seconds
    FROM position_feed f LEFT JOIN (
        SELECT poll_id, t, date_diff('second', t, date_trunc('second', landed_at)) AS delay,
            poll_id > min(poll_id) OVER (PARTITION BY satellite_id, t) AS repeats
        FROM ({_POSITIONS})) USING (poll_id)
    GROUP BY ALL"""

LATEST_POSITION = f"""
    SELECT satellite_id, poll_id, t AS event_timestamp, latitude, longitude, country, distance_km
    FROM ({_GEOCODED_POSITIONS})
    QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY t DESC, poll_id DESC) = 1"""

COUNTRY_VISITS = f"""
    SELECT satellite_id, min(t) AS first_seen, max(t) AS last_seen, country,
        count(*) AS position_count, min(distance_km) AS closest_km
    FROM (
        SELECT *, count(*) FILTER (starts) OVER w AS visit FROM (
            SELECT *, {_GAP_SECONDS} > 300 OR line_no IS DISTINCT FROM lag(line_no) OVER w AS starts
            FROM (SELECT * FROM ({_GEOCODED_POSITIONS}) {_FIRST_POLL_FILTER}) {_TRACK_WINDOW})
        {_TRACK_WINDOW})
    WHERE line_no IS NOT NULL GROUP BY satellite_id, visit, country"""

GROUND_TRACK_DAILY = f"""
    SELECT satellite_id, t::DATE AS event_date, count(*) AS position_count,
        count(*) FILTER (pause <= 300) AS leg_count, count(*) FILTER (pause > 300) AS gap_count,
        coalesce(sum(km) FILTER (pause <= 300), 0) AS distance_km
    FROM (
        SELECT *, {_GAP_SECONDS} AS pause,
            {_haversine_km("lag(latitude) OVER w", "lag(longitude) OVER w", "latitude", "longitude")} AS km
        FROM (SELECT * FROM ({_POSITIONS}) {_FIRST_POLL_FILTER}) {_TRACK_WINDOW})
    GROUP BY ALL"""

INGESTION_DELAYS = f"""
    SELECT poll_id, t AS event_timestamp,
        date_diff('second', t, date_trunc('second', landed_at)) AS delay_seconds
    FROM ({_POSITIONS})"""

DISTANCES_FROM_STATION = f"""
    SELECT poll_id, {_haversine_km("0", "0", "latitude", "longitude")} AS distance_km FROM ({_POSITIONS})"""

# The archived positions, excluding the data_file column.
ARCHIVED_POSITIONS = f"""
    SELECT poll_id, satellite_id, latitude, longitude, t AS event_timestamp, t::DATE AS event_date
    FROM ({_POSITIONS})"""
