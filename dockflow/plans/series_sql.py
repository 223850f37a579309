"""Reference SQL (DuckDB dialect) for the covariate encoding, the station dataset and the
series jobs built on it, over the raw tables as views."""

from dockflow.plans.covariate_sql import HOLIDAY_PARTS, WEATHER_PARTS
from dockflow.plans.trip_sql import TRIPS_CTE

_SCALED = ("temperature", "rainfall", "snowfall", "cloudcover", "wind_speed", "wind_direction")
_ZONES = (("Central", "zone_central"), ("North", "zone_north"), ("West", "zone_west"),
          ("South_West", "zone_south_west"), ("East", "zone_east"), ("South_East", "zone_south_east"))


def _scaled(c: str) -> str:
    return (f"CASE WHEN s.{c}_max = s.{c}_min THEN CASE WHEN w.{c} IS NULL THEN NULL ELSE 0.0 END "
            f"ELSE (w.{c} - s.{c}_min) / (s.{c}_max - s.{c}_min) END AS {c}")


COVARIATE_PARTS = HOLIDAY_PARTS + "," + WEATHER_PARTS + r""",
ev AS (
    SELECT title, TRY_CAST(start_date AS DATE) AS start_date, latitude = 'London-wide' AS citywide,
           TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
    FROM calendar_events
    WHERE title IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND location IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND start_date <> 'Cancelled'
),
event_cal AS (
    SELECT date AS start_date, TRUE AS citywide, 'London_all' AS zone FROM holidays
    UNION ALL
    SELECT start_date, citywide,
           CASE WHEN citywide THEN 'London_all'
                WHEN lat > 51.501072 AND lat < 51.523811 AND lon > -0.182406 AND lon < -0.101342 THEN 'Central'
                WHEN lat > 51.523811 AND lon > -0.182406 AND lon < -0.022306 THEN 'North'
                WHEN lat > 51.501072 AND lon < -0.182406 THEN 'West'
                WHEN lat < 51.501631 AND lon < -0.101342 THEN 'South_West'
                WHEN lat > 51.523811 AND lon > -0.022306 THEN 'East'
                WHEN lat < 51.523811 AND lon > -0.101342 THEN 'South_East'
                ELSE 'Other' END
    FROM ev
),
ev_counts AS (
    SELECT start_date AS date,
""" + ",\n".join(f"           CAST(sum(CASE WHEN citywide OR zone = '{z}' THEN 1 ELSE 0 END) AS INTEGER) AS {c}"
                 for z, c in _ZONES) + r""",
           CAST(count(*) AS INTEGER) AS event
    FROM event_cal WHERE start_date IS NOT NULL GROUP BY 1
),
stats AS (
    SELECT """ + ", ".join(f"min({c}) AS {c}_min, max({c}) AS {c}_max" for c in _SCALED) + r"""
    FROM weather WHERE ts <= TIMESTAMP '2022-01-01 23:00:00'
),
cov AS (
    SELECT w.ts,
           CAST(CAST(w.ts AS DATE) >= DATE '2022-05-24' AS INTEGER) AS elisabeth_line,
           CAST((CAST(w.ts AS DATE) > DATE '2020-03-24' AND CAST(w.ts AS DATE) <= DATE '2020-05-28')
             OR (CAST(w.ts AS DATE) > DATE '2020-11-05' AND CAST(w.ts AS DATE) <= DATE '2020-12-02')
             OR (CAST(w.ts AS DATE) > DATE '2021-01-04' AND CAST(w.ts AS DATE) <= DATE '2021-04-12') AS INTEGER) AS lockdown,
           CAST(CAST(w.ts AS DATE) IN (SELECT strike_date FROM strike_days WHERE strike_date IS NOT NULL) AS INTEGER) AS strike,
           CAST(CAST(w.ts AS DATE) IN (SELECT break_date FROM school_breaks WHERE break_date IS NOT NULL) AS INTEGER)
               AS school_holidays,
           CAST(w.daytime AS INTEGER) AS daytime,
""" + ",\n".join(f"           coalesce(e.{c}, 0) AS {c}" for _, c in _ZONES) + r""",
           coalesce(e.event, 0) AS event,
""" + ",\n".join(f"           {_scaled(c)}" for c in _SCALED) + r""",
           CAST(year(w.ts) AS INTEGER) AS year, CAST(month(w.ts) AS INTEGER) AS month,
           CAST(day(w.ts) AS INTEGER) AS day, CAST(hour(w.ts) AS INTEGER) AS hour,
           CAST(isodow(w.ts) - 1 AS INTEGER) AS weekday
    FROM weather w CROSS JOIN stats s LEFT JOIN ev_counts e ON e.date = CAST(w.ts AS DATE)
)
"""

BUILD_COVARIATES_SQL = "WITH " + COVARIATE_PARTS + "SELECT * FROM cov"

FUTURE_COVARIATES_SQL = "WITH " + COVARIATE_PARTS + "SELECT * FROM cov WHERE ts > TIMESTAMP '2022-07-03 23:00:00'"

DATASET_CTE = TRIPS_CTE + "," + COVARIATE_PARTS + r""",
span AS (SELECT min(start_hour) AS lo, max(start_hour) AS hi FROM flow),
stations AS (SELECT DISTINCT station FROM flow),
dataset AS (
    SELECT s.station, c.ts,
           CASE WHEN CAST(c.ts AS DATE) <= DATE '2022-01-01' THEN 'train'
                WHEN CAST(c.ts AS DATE) <= DATE '2022-07-01' THEN 'validation' ELSE 'test' END AS split,
           CAST(coalesce(f.arrivals - f.departures, 0) AS BIGINT) AS net,
           c.* EXCLUDE (ts)
    FROM stations s CROSS JOIN span CROSS JOIN cov c
    LEFT JOIN flow f ON f.station = s.station AND f.start_hour = c.ts
    WHERE c.ts BETWEEN span.lo AND span.hi
),
train AS (SELECT station, ts, net FROM dataset WHERE split = 'train')
"""

BUILD_STATION_DATASET_SQL = DATASET_CTE + "SELECT * FROM dataset"

NEXT_HOUR_TARGET_SQL = DATASET_CTE + """
SELECT * FROM (SELECT station, ts, net, lead(net) OVER (PARTITION BY station ORDER BY ts) AS target FROM dataset)
WHERE target IS NOT NULL
"""

ROLLING_FLOW_STATS_SQL = DATASET_CTE + """
SELECT station, ts, net,
       CASE WHEN count(net) OVER w = 12 THEN avg(net) OVER w END AS roll_mean,
       CASE WHEN count(net) OVER w = 12 THEN stddev_samp(net) OVER w END AS roll_std
FROM dataset
WINDOW w AS (PARTITION BY station ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

SPLIT_BY_RATIO_SQL = DATASET_CTE + """,
ranked AS (
    SELECT station, ts, net, row_number() OVER (PARTITION BY station ORDER BY ts) AS pos,
           count(*) OVER (PARTITION BY station) AS n
    FROM dataset
)
SELECT station, ts, 'train' AS part, net FROM ranked WHERE pos <= ceil(0.9 * n)
UNION ALL
SELECT station, ts, 'test', net FROM ranked WHERE pos > ceil(0.9 * n) - 24
"""

LAST_WEEK_PER_STATION_SQL = DATASET_CTE + """
SELECT station, ts, net, steps_back FROM (
    SELECT station, ts, net,
           CAST(row_number() OVER (PARTITION BY station ORDER BY ts DESC) - 1 AS INTEGER) AS steps_back
    FROM train) WHERE steps_back < 168
"""

ROBUST_SCALED_FLOW_SQL = DATASET_CTE + """,
st AS (
    SELECT station, quantile_cont(net, 0.5) AS median,
           CASE WHEN quantile_cont(net, 0.75) = quantile_cont(net, 0.25) THEN 1.0
                ELSE quantile_cont(net, 0.75) - quantile_cont(net, 0.25) END AS iqr
    FROM train GROUP BY station
)
SELECT d.station, d.ts, d.split, d.net, st.median, st.iqr, (d.net - st.median) / st.iqr AS scaled
FROM dataset d JOIN st USING (station)
"""

NAIVE_CTE = DATASET_CTE + """,
last AS (
    SELECT station, max(ts) AS last_ts, count(*) AS n FROM train GROUP BY station
),
tail AS (
    SELECT station, net, CAST(row_number() OVER (PARTITION BY station ORDER BY ts DESC) - 1 AS INTEGER) AS back
    FROM train
),
plan AS (
    SELECT l.station, l.last_ts, k.k, h.h, k.k - 1 - ((h.h - 1) % k.k) AS back, l.n
    FROM last l CROSS JOIN (VALUES (1), (24)) k(k) CROSS JOIN range(1, 169) h(h)
    WHERE l.n >= k.k
),
naive AS (
    SELECT p.station, CAST(p.k AS INTEGER) AS k, CAST(p.h AS INTEGER) AS h, p.last_ts + p.h * INTERVAL 1 HOUR AS ts,
           CAST(t.net AS DOUBLE) AS forecast
    FROM plan p JOIN tail t ON t.station = p.station AND t.back = p.back
)
"""

NAIVE_SEASONAL_FORECAST_SQL = NAIVE_CTE + "SELECT * FROM naive"

NAIVE_SHIFTED_FORECAST_SQL = NAIVE_CTE + """
SELECT n.station, n.k, n.h, n.ts, n.forecast - t.net AS forecast
FROM naive n JOIN tail t ON t.station = n.station AND t.back = 0
"""

ROLLING_BACKTEST_SQL = DATASET_CTE + """,
ranked AS (
    SELECT station, ts, net, row_number() OVER (PARTITION BY station ORDER BY ts) AS pos,
           count(*) OVER (PARTITION BY station) AS n,
           lag(net, 24) OVER (PARTITION BY station ORDER BY ts) AS fc
    FROM train
)
SELECT station, ts, CAST(fc AS DOUBLE) AS forecast, net AS actual, CAST(fc - net AS DOUBLE) AS error
FROM ranked WHERE pos >= floor(0.6 * n) + 3 AND pos - 3 >= 24
"""

def _acf_cte(max_lag: int) -> str:
    lags = ",\n".join(f"           yc * lag(yc, {k}) OVER (PARTITION BY station ORDER BY ts) AS p{k}"
                       for k in range(1, max_lag + 1))
    sums = ",\n".join(f"           coalesce(sum(p{k}), 0) AS s{k}" for k in range(1, max_lag + 1))
    unpivot = "\n    UNION ALL ".join(f"SELECT station, n, s0, {k} AS lag, s{k} AS s FROM sums"
                                      for k in range(1, max_lag + 1))
    return DATASET_CTE + f""",
centred AS (SELECT station, ts, net - avg(net) OVER (PARTITION BY station) AS yc FROM train),
lagged AS (
    SELECT station, yc,
{lags}
    FROM centred
),
sums AS (
    SELECT station, count(*) AS n, sum(yc * yc) AS s0,
{sums}
    FROM lagged GROUP BY station
),
long AS (
    {unpivot}
),
acf AS (
    SELECT station, n, lag, CASE WHEN s0 <> 0 THEN s / s0 END AS acf FROM long
),
acf_cum AS (
    SELECT *, coalesce(sum(acf * acf) OVER (PARTITION BY station ORDER BY lag
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cum
    FROM acf
)
"""


STATION_ACF_SQL = _acf_cte(48) + """
SELECT station, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN acf IS NOT NULL OR lag = 1 THEN 1.96 * sqrt((1 + 2 * cum) / n) END AS band, CAST(n AS BIGINT) AS n
FROM acf_cum
"""

STATION_SEASONALITY_SQL = _acf_cte(25) + """,
peaks AS (
    SELECT *, lag(acf) OVER (PARTITION BY station ORDER BY lag) AS prev,
           lead(acf) OVER (PARTITION BY station ORDER BY lag) AS nxt
    FROM acf_cum
)
SELECT station, CAST(lag AS INTEGER) AS period, acf,
       coalesce(acf > prev AND acf > nxt AND abs(acf) > 1.959964 * sqrt((1 + 2 * cum) / n), FALSE) AS is_seasonal
FROM peaks WHERE lag BETWEEN 2 AND 24
"""

REFERENCE_SQL = {
    "station_acf": STATION_ACF_SQL,
    "station_seasonality": STATION_SEASONALITY_SQL,
    "build_covariates": BUILD_COVARIATES_SQL,
    "future_covariates": FUTURE_COVARIATES_SQL,
    "build_station_dataset": BUILD_STATION_DATASET_SQL,
    "next_hour_target": NEXT_HOUR_TARGET_SQL,
    "rolling_flow_stats": ROLLING_FLOW_STATS_SQL,
    "split_by_ratio": SPLIT_BY_RATIO_SQL,
    "last_week_per_station": LAST_WEEK_PER_STATION_SQL,
    "robust_scaled_flow": ROBUST_SCALED_FLOW_SQL,
    "naive_seasonal_forecast": NAIVE_SEASONAL_FORECAST_SQL,
    "naive_shifted_forecast": NAIVE_SHIFTED_FORECAST_SQL,
    "rolling_backtest": ROLLING_BACKTEST_SQL,
}
