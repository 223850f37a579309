"""Reference SQL (DuckDB dialect) for the station-feed jobs, over the raw tables as views."""

from dockflow.plans.trip_sql import TRIPS_CTE

# Snapshot rows: one per place of every complete JSON-array payload, copies of a poll counted once.
SNAPSHOT_PARTS = r"""
polls AS (
    SELECT poll_id, min(fetched_at) AS fetched_at, min(payload) AS payload FROM station_polls GROUP BY poll_id
),
places AS (
    SELECT poll_id, fetched_at AS captured_at, unnest(CAST(json(payload) AS JSON[])) AS place
    FROM polls WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
),
props AS (
    SELECT poll_id, captured_at, place,
           CAST(json_extract(place, '$.additionalProperties')
                AS STRUCT(category VARCHAR, "key" VARCHAR, sourceSystemKey VARCHAR, "value" VARCHAR)[]) AS ps
    FROM places
),
snapshots AS (
    SELECT poll_id, captured_at,
           list_filter(ps, lambda x: x.key = 'TerminalName')[1].value AS station_id,
           json_extract_string(place, '$.commonName') AS station_name,
           TRY_CAST(json_extract(place, '$.lat') AS DOUBLE) AS lat,
           TRY_CAST(json_extract(place, '$.lon') AS DOUBLE) AS lon,
           TRY_CAST(list_filter(ps, lambda x: x.key = 'NbBikes')[1].value AS INTEGER) AS num_bikes,
           TRY_CAST(list_filter(ps, lambda x: x.key = 'NbEmptyDocks')[1].value AS INTEGER) AS num_empty_docks,
           TRY_CAST(list_filter(ps, lambda x: x.key = 'NbDocks')[1].value AS INTEGER) AS num_docks_reported,
           TRY_CAST(list_filter(ps, lambda x: x.key = 'NbStandardBikes')[1].value AS INTEGER) AS num_standard_bikes,
           TRY_CAST(list_filter(ps, lambda x: x.key = 'NbEBikes')[1].value AS INTEGER) AS num_ebikes
    FROM props
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY captured_at DESC, poll_id DESC) AS rn
        FROM snapshots) WHERE rn = 1
),
zones AS (
    SELECT station_id, station_name,
           translate(lower(regexp_replace(station_name, '^\s+|\s+$', '', 'g')), ', .()&''', '__') AS slug, lat, lon,
           CASE WHEN lat > 51.501072 AND lat < 51.523811 AND lon > -0.182406 AND lon < -0.101342 THEN 'Central'
                WHEN lat > 51.523811 AND lon > -0.182406 AND lon < -0.022306 THEN 'North'
                WHEN lat > 51.501072 AND lon < -0.182406 THEN 'West'
                WHEN lat < 51.501631 AND lon < -0.101342 THEN 'South_West'
                WHEN lat > 51.523811 AND lon > -0.022306 THEN 'East'
                WHEN lat < 51.523811 AND lon > -0.101342 THEN 'South_East'
                ELSE 'Other' END AS zone
    FROM latest
),
slug_zones AS (
    SELECT slug, arg_min(zone, station_id) AS zone FROM zones WHERE slug IS NOT NULL GROUP BY slug
)
"""

STREAM_STATION_STATUS_SQL = "WITH " + SNAPSHOT_PARTS + """
SELECT poll_id, captured_at, station_id, station_name, lat, lon, num_bikes, num_empty_docks,
       num_bikes + num_empty_docks AS num_docks, num_docks_reported, num_standard_bikes, num_ebikes
FROM snapshots
"""

CURRENT_STATION_STATUS_SQL = "WITH " + SNAPSHOT_PARTS + """
SELECT station_id, station_name, captured_at, lat, lon, num_bikes, num_empty_docks,
       num_bikes + num_empty_docks AS num_docks
FROM latest
"""

STATION_ZONES_SQL = "WITH " + SNAPSHOT_PARTS + "SELECT * FROM zones"

DOCK_OCCUPANCY_PROFILE_SQL = "WITH " + SNAPSHOT_PARTS + """
SELECT station_id, CAST(hour(captured_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS snapshots,
       avg(CASE WHEN num_bikes = 0 THEN 1.0 ELSE 0.0 END) AS empty_share,
       avg(CASE WHEN num_empty_docks = 0 THEN 1.0 ELSE 0.0 END) AS full_share
FROM snapshots WHERE num_bikes IS NOT NULL AND num_empty_docks IS NOT NULL
GROUP BY 1, 2
"""

STATION_CAPACITY_TREND_SQL = "WITH " + SNAPSHOT_PARTS + """
SELECT station_id, CAST(captured_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS snapshots,
       avg(num_docks_reported) AS mean_docks_reported, avg(num_bikes + num_empty_docks) AS mean_docks_usable,
       avg(num_bikes) AS mean_bikes, avg(num_ebikes) AS mean_ebikes,
       avg(num_docks_reported - (num_bikes + num_empty_docks)) AS mean_unusable_docks
FROM snapshots GROUP BY 1, 2
"""

ZONE_HOURLY_FLOW_SQL = TRIPS_CTE + "," + SNAPSHOT_PARTS + """
SELECT coalesce(z.zone, 'Unknown') AS zone, f.start_hour,
       CAST(sum(f.departures) AS BIGINT) AS departures, CAST(sum(f.arrivals) AS BIGINT) AS arrivals,
       CAST(sum(f.arrivals) - sum(f.departures) AS BIGINT) AS net
FROM flow f LEFT JOIN slug_zones z ON z.slug = f.station
GROUP BY 1, 2
"""

ZONE_OD_DAILY_SQL = TRIPS_CTE + "," + SNAPSHOT_PARTS + r"""
SELECT CAST(od.start_hour AS DATE) AS day, coalesce(zo.zone, 'Unknown') AS origin_zone,
       coalesce(zd.zone, 'Unknown') AS dest_zone, CAST(sum(od.trips) AS BIGINT) AS trips
FROM od
LEFT JOIN slug_zones zo ON zo.slug = translate(lower(regexp_replace(od.origin, '^\s+|\s+$', '', 'g')), ', .()&''', '__')
LEFT JOIN slug_zones zd ON zd.slug = translate(lower(regexp_replace(od.dest, '^\s+|\s+$', '', 'g')), ', .()&''', '__')
GROUP BY 1, 2, 3
"""

REFERENCE_SQL = {
    "stream_station_status": STREAM_STATION_STATUS_SQL,
    "current_station_status": CURRENT_STATION_STATUS_SQL,
    "station_zones": STATION_ZONES_SQL,
    "dock_occupancy_profile": DOCK_OCCUPANCY_PROFILE_SQL,
    "station_capacity_trend": STATION_CAPACITY_TREND_SQL,
    "zone_hourly_flow": ZONE_HOURLY_FLOW_SQL,
    "zone_od_daily": ZONE_OD_DAILY_SQL,
}
