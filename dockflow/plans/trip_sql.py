"""Reference SQL (DuckDB dialect) for the trip jobs, over the raw tables as views.

Each constant states, independently of the Spark plan, what one job
returns; the tests run both on small tables and compare them.
"""

# The three extract layouts mapped by name onto one trip schema.
PARSED_COLUMNS = r"""
        coalesce(TRY_CAST(rental_id AS BIGINT), TRY_CAST(number AS BIGINT)) AS rental_id,
        coalesce(TRY_CAST(duration AS DOUBLE), TRY_CAST(duration_seconds AS DOUBLE),
                 TRY_CAST(total_duration_ms AS DOUBLE) / 1000.0) AS duration_s,
        coalesce(TRY_CAST(bike_id AS BIGINT), TRY_CAST(bike_number AS BIGINT)) AS bike_id,
        CASE WHEN regexp_matches(start_date, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$')
                  THEN try_strptime(start_date, '%d/%m/%Y %H:%M:%S')
             WHEN regexp_matches(start_date, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
                  THEN try_strptime(start_date, '%d/%m/%Y %H:%M')
             WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$')
                  THEN try_strptime(start_date, '%Y-%m-%d %H:%M') END AS start_ts,
        CASE WHEN regexp_matches(end_date, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$')
                  THEN try_strptime(end_date, '%d/%m/%Y %H:%M:%S')
             WHEN regexp_matches(end_date, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
                  THEN try_strptime(end_date, '%d/%m/%Y %H:%M')
             WHEN regexp_matches(end_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$')
                  THEN try_strptime(end_date, '%Y-%m-%d %H:%M') END AS end_ts,
        coalesce(startstation_id, start_station_id, start_station_number) AS origin_id,
        coalesce(startstation_name, start_station_name, start_station) AS origin,
        coalesce(endstation_id, end_station_id, end_station_number) AS dest_id,
        coalesce(endstation_name, end_station_name, end_station) AS dest,
        source_file
"""

# Trips as ingested: listed .csv extracts, three layouts mapped by name,
# rows without a parseable start time left out.
TRIPS_CTE = r"""
WITH keys AS (
    SELECT DISTINCT regexp_replace(entry, '^\s+|\s+$', '', 'g') AS source_file
    FROM file_manifest
    WHERE lower(regexp_replace(entry, '^\s+|\s+$', '', 'g')) LIKE '%.csv'
),
parsed AS (
    SELECT
""" + PARSED_COLUMNS + r"""    FROM trip_records
    WHERE source_file IN (SELECT source_file FROM keys)
),
trips AS (SELECT * FROM parsed WHERE start_ts IS NOT NULL),
od AS (
    SELECT date_trunc('hour', start_ts) AS start_hour, origin, dest, count(duration_s) AS trips
    FROM trips WHERE origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT 'origin' AS side, origin AS raw_name, start_hour, trips FROM od
    UNION ALL
    SELECT 'dest', dest, start_hour, trips FROM od
),
slugged AS (
    SELECT *, translate(lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')), ', .()&''', '__') AS station
    FROM sides
),
shared AS (
    SELECT side, station, count(DISTINCT raw_name) AS names FROM slugged GROUP BY ALL HAVING count(DISTINCT raw_name) >= 2
),
flow AS (
    SELECT station, start_hour,
           CAST(sum(CASE WHEN side = 'origin' THEN trips ELSE 0 END) AS BIGINT) AS departures,
           CAST(sum(CASE WHEN side = 'dest' THEN trips ELSE 0 END) AS BIGINT) AS arrivals
    FROM slugged s
    WHERE NOT EXISTS (SELECT 1 FROM shared x WHERE x.side = s.side AND x.station = s.station)
    GROUP BY ALL
)
"""

INGEST_TRIP_FILES_SQL = TRIPS_CTE + "SELECT * FROM trips"

BUILD_OD_HOURLY_SQL = TRIPS_CTE + "SELECT start_hour, origin, dest, CAST(trips AS BIGINT) AS trips FROM od"

BUILD_NET_FLOW_SQL = TRIPS_CTE + """
SELECT station, start_hour, departures, arrivals, arrivals - departures AS net FROM flow
"""

OD_BY_TIMESTAMP_SQL = TRIPS_CTE + """
SELECT start_ts, origin, dest, CAST(count(duration_s) AS BIGINT) AS trips
FROM trips WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
"""

STATION_TOTALS_SQL = TRIPS_CTE + """
SELECT station, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CAST(sum(departures) + sum(arrivals) AS BIGINT) AS total
FROM flow GROUP BY station
"""

TOP_STATIONS_SQL = TRIPS_CTE + """,
totals AS (
    SELECT station, sum(departures) AS departures, sum(arrivals) AS arrivals,
           sum(departures) + sum(arrivals) AS total
    FROM flow GROUP BY station
),
long AS (
    SELECT 'departures' AS measure, station, departures AS value FROM totals
    UNION ALL SELECT 'arrivals', station, arrivals FROM totals
    UNION ALL SELECT 'total', station, total FROM totals
),
ranked AS (
    SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, station ASC) AS INTEGER) AS rank,
           station, CAST(value AS BIGINT) AS value
    FROM long
)
SELECT * FROM ranked WHERE rank <= 10
"""

MONTHLY_STATION_FLOW_SQL = TRIPS_CTE + """
SELECT station, CAST(date_trunc('month', start_hour) AS DATE) AS month_start,
       CAST(last_day(date_trunc('month', start_hour)) AS DATE) AS month_end,
       CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CAST(sum(arrivals) - sum(departures) AS BIGINT) AS net
FROM flow GROUP BY ALL
"""

STATION_UNIVERSE_SQL = TRIPS_CTE + """
SELECT raw_name AS station, bool_or(side = 'origin') AS as_origin, bool_or(side = 'dest') AS as_dest
FROM sides WHERE raw_name IS NOT NULL GROUP BY raw_name
"""

DESTINATION_ONLY_STATIONS_SQL = TRIPS_CTE + """
SELECT dest AS station, CAST(sum(trips) AS BIGINT) AS trips_in FROM od
WHERE dest NOT IN (SELECT origin FROM od) GROUP BY dest
"""

AMBIGUOUS_STATION_NAMES_SQL = TRIPS_CTE + """
SELECT s.side, s.raw_name, s.station AS slug, CAST(x.names AS BIGINT) AS names, CAST(sum(s.trips) AS BIGINT) AS trips
FROM slugged s JOIN shared x ON x.side = s.side AND x.station = s.station
GROUP BY s.side, s.raw_name, s.station, x.names
"""

SCAN_TIME_RANGE_SQL = TRIPS_CTE + """
SELECT start_hour, origin, dest, CAST(trips AS BIGINT) AS trips FROM od
WHERE start_hour BETWEEN TIMESTAMP '2021-06-01 00:00:00' AND TIMESTAMP '2021-06-30 00:00:00'
"""

HOURLY_OD_NORMS_SQL = TRIPS_CTE + """
SELECT start_hour, CAST(sum(trips) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE trips > 0) AS BIGINT) AS pairs,
       sqrt(sum(CAST(trips AS DOUBLE) * trips)) AS norm
FROM od GROUP BY start_hour
"""

TRIP_DISTINCT_COUNTS_SQL = TRIPS_CTE + """
SELECT 'trips' AS measure, CAST(count(*) AS BIGINT) AS value FROM trips
UNION ALL SELECT 'origins', count(DISTINCT origin) FROM trips
UNION ALL SELECT 'dests', count(DISTINCT dest) FROM trips
UNION ALL SELECT 'stations', count(DISTINCT name) FROM (SELECT origin AS name FROM trips UNION ALL SELECT dest FROM trips)
UNION ALL SELECT 'bikes', count(DISTINCT bike_id) FROM trips
UNION ALL SELECT 'hours', count(DISTINCT date_trunc('hour', start_ts)) FROM trips
"""

PROFILE_TRIP_COLUMNS_SQL = TRIPS_CTE + """,
vals AS (
    SELECT 'duration_s' AS column_name, CAST(duration_s AS DOUBLE) AS v FROM trips
    UNION ALL SELECT 'bike_id', CAST(bike_id AS DOUBLE) FROM trips
    UNION ALL SELECT 'rental_id', CAST(rental_id AS DOUBLE) FROM trips
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, CAST(count(*) - count(v) AS BIGINT) AS nulls,
       avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM vals GROUP BY column_name
"""

OD_TENSOR_ENTRIES_SQL = TRIPS_CTE + """,
names AS (SELECT name, row_number() OVER (ORDER BY name) - 1 AS code
          FROM (SELECT DISTINCT origin AS name FROM od UNION SELECT DISTINCT dest FROM od)),
hours AS (SELECT start_hour, row_number() OVER (ORDER BY start_hour) - 1 AS code
          FROM (SELECT DISTINCT start_hour FROM od))
SELECT CAST(o.code AS BIGINT) AS i, CAST(d.code AS BIGINT) AS j, CAST(h.code AS BIGINT) AS k,
       CAST(od.trips AS BIGINT) AS value
FROM od JOIN names o ON o.name = od.origin JOIN names d ON d.name = od.dest JOIN hours h ON h.start_hour = od.start_hour
"""

TRIP_QUALITY_REPORT_SQL = r"""
WITH parsed_all AS (
    SELECT
""" + PARSED_COLUMNS + r"""    FROM trip_records
),
flags AS (
    SELECT *,
           row_number() OVER (PARTITION BY rental_id, duration_s, bike_id, start_ts, end_ts, origin_id, origin,
                                           dest_id, dest, source_file) AS copy_no,
           min(source_file) OVER (PARTITION BY rental_id) AS first_file
    FROM parsed_all
),
broken AS (
    SELECT source_file, 'missing_start_ts' AS rule FROM flags WHERE start_ts IS NULL
    UNION ALL SELECT source_file, 'missing_duration' FROM flags WHERE duration_s IS NULL
    UNION ALL SELECT source_file, 'long_duration' FROM flags WHERE duration_s >= 3600
    UNION ALL SELECT source_file, 'nonpositive_duration' FROM flags WHERE duration_s <= 0
    UNION ALL SELECT source_file, 'missing_origin' FROM flags WHERE origin IS NULL
    UNION ALL SELECT source_file, 'missing_dest' FROM flags WHERE dest IS NULL
    UNION ALL SELECT source_file, 'duplicate_row' FROM flags WHERE copy_no > 1
    UNION ALL SELECT source_file, 'repeated_rental' FROM flags WHERE rental_id IS NOT NULL AND first_file < source_file
)
SELECT source_file, rule, CAST(count(*) AS BIGINT) AS rows FROM broken GROUP BY ALL
"""

INCREMENTAL_TRIP_MERGE_SQL = TRIPS_CTE + """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY rental_id
        ORDER BY source_file DESC, duration_s DESC NULLS LAST, bike_id DESC NULLS LAST, start_ts DESC NULLS LAST,
                 end_ts DESC NULLS LAST, origin_id DESC NULLS LAST, origin DESC NULLS LAST,
                 dest_id DESC NULLS LAST, dest DESC NULLS LAST) AS rn
    FROM trips WHERE rental_id IS NOT NULL)
WHERE rn = 1
"""

REFERENCE_SQL = {
    "incremental_trip_merge": INCREMENTAL_TRIP_MERGE_SQL,
    "trip_quality_report": TRIP_QUALITY_REPORT_SQL,
    "ingest_trip_files": INGEST_TRIP_FILES_SQL,
    "build_od_hourly": BUILD_OD_HOURLY_SQL,
    "build_net_flow": BUILD_NET_FLOW_SQL,
    "od_by_timestamp": OD_BY_TIMESTAMP_SQL,
    "station_totals": STATION_TOTALS_SQL,
    "top_stations": TOP_STATIONS_SQL,
    "monthly_station_flow": MONTHLY_STATION_FLOW_SQL,
    "station_universe": STATION_UNIVERSE_SQL,
    "destination_only_stations": DESTINATION_ONLY_STATIONS_SQL,
    "ambiguous_station_names": AMBIGUOUS_STATION_NAMES_SQL,
    "scan_time_range": SCAN_TIME_RANGE_SQL,
    "reuse_range_extract": SCAN_TIME_RANGE_SQL,
    "hourly_od_norms": HOURLY_OD_NORMS_SQL,
    "trip_distinct_counts": TRIP_DISTINCT_COUNTS_SQL,
    "profile_trip_columns": PROFILE_TRIP_COLUMNS_SQL,
    "stream_od_hourly": BUILD_OD_HOURLY_SQL,
}
