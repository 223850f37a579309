"""Reference SQL (DuckDB dialect) for the feed and calendar jobs, over the raw tables as views."""

from dockflow.plans.trip_sql import TRIPS_CTE

WEATHER_PARTS = r"""
w AS (
    SELECT unnest(CAST(json_extract(payload, '$.hourly.time') AS VARCHAR[])) AS time,
           unnest(CAST(json_extract(payload, '$.hourly.temperature_2m') AS DOUBLE[])) AS temperature,
           unnest(CAST(json_extract(payload, '$.hourly.rain') AS DOUBLE[])) AS rainfall,
           unnest(CAST(json_extract(payload, '$.hourly.snowfall') AS DOUBLE[])) AS snowfall,
           unnest(CAST(json_extract(payload, '$.hourly.cloudcover') AS DOUBLE[])) AS cloudcover,
           unnest(CAST(json_extract(payload, '$.hourly.windspeed_10m') AS DOUBLE[])) AS wind_speed,
           unnest(CAST(json_extract(payload, '$.hourly.winddirection_10m') AS DOUBLE[])) AS wind_direction
    FROM feed_responses WHERE feed = 'hourly_weather'
),
wh AS (
    SELECT try_strptime(time, '%Y-%m-%dT%H:%M') AS ts, min(temperature) AS temperature, min(rainfall) AS rainfall,
           min(snowfall) AS snowfall, min(cloudcover) AS cloudcover, min(wind_speed) AS wind_speed,
           min(wind_direction) AS wind_direction
    FROM w WHERE try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL GROUP BY 1
),
s AS (
    SELECT try_strptime(unnest(CAST(json_extract(payload, '$.daily.sunrise') AS VARCHAR[])), '%Y-%m-%dT%H:%M') AS sunrise,
           try_strptime(unnest(CAST(json_extract(payload, '$.daily.sunset') AS VARCHAR[])), '%Y-%m-%dT%H:%M') AS sunset
    FROM feed_responses WHERE feed = 'daily_sun'
),
sd AS (
    SELECT CAST(sunrise AS DATE) AS date, min(sunrise) AS sunrise, min(sunset) AS sunset
    FROM s WHERE sunrise IS NOT NULL GROUP BY 1
),
weather AS (
    SELECT wh.ts, wh.temperature, wh.rainfall, wh.snowfall, wh.cloudcover, wh.wind_speed, wh.wind_direction,
           sd.sunrise, sd.sunset, (sd.sunrise <= wh.ts AND wh.ts < sd.sunset) AS daytime
    FROM wh JOIN sd ON CAST(wh.ts AS DATE) = sd.date
)
"""

HOURLY_WEATHER_SQL = "WITH " + WEATHER_PARTS + "SELECT * FROM weather"

HOLIDAY_PARTS = r"""
feed AS (
    SELECT e.title AS title, TRY_CAST(e.date AS DATE) AS date, 0 AS priority, 'feed' AS source
    FROM (SELECT unnest(CAST(json_extract(payload, '$."england-and-wales".events')
                             AS STRUCT(title VARCHAR, date VARCHAR, notes VARCHAR, bunting BOOLEAN)[])) AS e
          FROM feed_responses WHERE feed = 'bank_holidays')
),
sheet AS (
    SELECT CASE name
               WHEN 'May Day (Early May Bank Holiday)' THEN 'Early_May_bank_holiday'
               WHEN 'Spring Bank Holiday' THEN 'Spring_bank_holiday'
               WHEN 'Summer Bank Holiday' THEN 'Summer_bank_holiday'
               WHEN 'Christmas' THEN 'Christmas_Day'
               WHEN 'New Year''s Day' THEN 'New_Years_Day'
               ELSE name END AS title,
           TRY_CAST(holiday_date AS DATE) AS date, 1 AS priority, 'sheet' AS source
    FROM holiday_sheet
    WHERE bank_holiday = 1 AND year(TRY_CAST(holiday_date AS DATE)) BETWEEN 2014 AND 2018
),
both_sources AS (
    SELECT * FROM feed WHERE date <= DATE '2023-12-31'
    UNION ALL SELECT * FROM sheet
),
holidays AS (
    SELECT date, title, source FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY priority, title) AS rn
        FROM both_sources WHERE date IS NOT NULL) WHERE rn = 1
)
"""

HOLIDAYS_CTE = "WITH " + HOLIDAY_PARTS

HOLIDAY_CALENDAR_SQL = HOLIDAYS_CTE + "SELECT date, title, source FROM holidays"

EVENT_CALENDAR_SQL = HOLIDAYS_CTE + r""",
ev AS (
    SELECT title, TRY_CAST(start_date AS DATE) AS start_date, TRY_CAST(end_date AS DATE) AS end_date, location,
           latitude = 'London-wide' AS citywide,
           TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
    FROM calendar_events
    WHERE title IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND location IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND start_date <> 'Cancelled'
)
SELECT title, date AS start_date, date AS end_date, CAST(NULL AS VARCHAR) AS location,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude, TRUE AS citywide, 'London_all' AS zone
FROM holidays
UNION ALL
SELECT title, start_date, end_date, location,
       CASE WHEN citywide THEN NULL ELSE lat END, CASE WHEN citywide THEN NULL ELSE lon END, citywide,
       CASE WHEN citywide THEN 'London_all'
            WHEN lat > 51.501072 AND lat < 51.523811 AND lon > -0.182406 AND lon < -0.101342 THEN 'Central'
            WHEN lat > 51.523811 AND lon > -0.182406 AND lon < -0.022306 THEN 'North'
            WHEN lat > 51.501072 AND lon < -0.182406 THEN 'West'
            WHEN lat < 51.501631 AND lon < -0.101342 THEN 'South_West'
            WHEN lat > 51.523811 AND lon > -0.022306 THEN 'East'
            WHEN lat < 51.523811 AND lon > -0.101342 THEN 'South_East'
            ELSE 'Other' END
FROM ev
"""

DEMAND_PROFILE_SQL = TRIPS_CTE + "," + HOLIDAY_PARTS + r""",
span AS (SELECT min(start_hour) AS lo, max(start_hour) AS hi FROM od),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS start_hour FROM span),
demand AS (
    SELECT h.start_hour, coalesce(t.trips, 0) AS trips, CAST(h.start_hour AS DATE) IN (SELECT date FROM holidays) AS is_holiday
    FROM hours h LEFT JOIN (SELECT start_hour, sum(trips) AS trips FROM od GROUP BY 1) t USING (start_hour)
)
SELECT 'hour_holiday' AS profile, CAST(hour(start_hour) AS INTEGER) AS hour, CAST(NULL AS INTEGER) AS weekday, is_holiday,
       avg(trips) AS mean_trips, stddev_samp(trips) AS std_trips, CAST(count(*) AS BIGINT) AS hours
FROM demand GROUP BY 2, 4
UNION ALL
SELECT 'weekday', CAST(NULL AS INTEGER), CAST(isodow(start_hour) - 1 AS INTEGER), CAST(NULL AS BOOLEAN),
       avg(trips), stddev_samp(trips), CAST(count(*) AS BIGINT)
FROM demand GROUP BY 3
"""

WEATHER_DEMAND_RESPONSE_SQL = TRIPS_CTE + "," + WEATHER_PARTS + r""",
span AS (SELECT min(start_hour) AS lo, max(start_hour) AS hi FROM od),
per_hour AS (SELECT start_hour, sum(trips) AS trips FROM od GROUP BY 1)
SELECT CASE WHEN rainfall IS NULL THEN 'unknown' WHEN rainfall = 0 THEN 'dry' WHEN rainfall < 2.5 THEN 'light'
            ELSE 'heavy' END AS rain_band,
       CAST(floor(temperature / 5) * 5 AS INTEGER) AS temp_band,
       CAST(count(*) AS BIGINT) AS hours, avg(CAST(coalesce(p.trips, 0) AS DOUBLE)) AS mean_departures
FROM weather w JOIN span ON w.ts BETWEEN span.lo AND span.hi
LEFT JOIN per_hour p ON p.start_hour = w.ts
GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "demand_profile": DEMAND_PROFILE_SQL,
    "weather_demand_response": WEATHER_DEMAND_RESPONSE_SQL,
    "hourly_weather": HOURLY_WEATHER_SQL,
    "holiday_calendar": HOLIDAY_CALENDAR_SQL,
    "event_calendar": EVENT_CALENDAR_SQL,
}
