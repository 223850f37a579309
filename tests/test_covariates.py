"""Covariate semantics on made-up feed responses and calendar rows."""

import datetime as dt
import json

from dockflow.operators import covariates as cov

D = dt.date(2021, 6, 1)


def responses(spark, hours, sunrise="2021-06-01T04:45", sunset="2021-06-01T21:10", temps=None):
    weather = {"hourly": {"time": hours, "temperature_2m": temps or [10.0] * len(hours),
                          "rain": [0.0] * len(hours), "snowfall": [0.0] * len(hours),
                          "cloudcover": [50.0] * len(hours), "windspeed_10m": [5.0] * len(hours),
                          "winddirection_10m": [90.0] * len(hours)}}
    sun = {"daily": {"time": ["2021-06-01"], "sunrise": [sunrise], "sunset": [sunset]}}
    holidays = {"england-and-wales": {"division": "england-and-wales", "events": [
        {"title": "Made-up Holiday", "date": "2021-06-01", "notes": "", "bunting": True}]}}
    return spark.createDataFrame(
        [(1, "hourly_weather", dt.datetime(2022, 1, 1), json.dumps(weather)),
         (2, "daily_sun", dt.datetime(2022, 1, 1), json.dumps(sun)),
         (3, "bank_holidays", dt.datetime(2022, 1, 1), json.dumps(holidays))],
        "response_id long, feed string, fetched_at timestamp_ntz, payload string")


def test_daytime_includes_sunrise_excludes_sunset(spark):
    r = responses(spark, ["2021-06-01T04:00", "2021-06-01T05:00", "2021-06-01T21:00"],
                  sunrise="2021-06-01T05:00", sunset="2021-06-01T21:00")
    got = {row.ts.hour: row.daytime for row in cov.hourly_weather(r).collect()}
    assert got == {4: False, 5: True, 21: False}


def test_zone_counts_strike_and_school(spark):
    r = responses(spark, ["2021-06-01T10:00"])
    sheet = spark.createDataFrame([], "name string, holiday_date string, bank_holiday int")
    events = spark.createDataFrame(
        [("Made-up Fair", "2021-06-01", "2021-06-03", "Somewhere", "51.51", "-0.15")],
        "title string, start_date string, end_date string, location string, latitude string, longitude string")
    school = spark.createDataFrame([], "break_date date, school_holidays string")
    strikes = spark.createDataFrame([(D, "Made-up walkout"), (D, "Made-up walkout")], "strike_date date, strike string")
    cal = cov.event_calendar(cov.holiday_calendar(r, sheet), events)
    weather = cov.hourly_weather(r)
    stats = cov.collect_stats(cov.fit_minmax(weather))
    row = cov.encode_covariates(weather, cal, school, strikes, stats).first()
    assert row.zone_central == 2 and row.zone_north == 1 and row.event == 2
    assert row.strike == 1 and row.school_holidays == 0
    assert row.temperature == 0.0  # a constant column scales to 0
    assert row.weekday == 1 and row.hour == 10


def test_holiday_sheet_recodes_and_feed_wins(spark):
    r = responses(spark, ["2021-06-01T10:00"])
    sheet = spark.createDataFrame(
        [("Christmas", "2016-12-25", 1), ("Christmas", "2016-12-25", 1), ("Halloween", "2016-10-31", 0),
         ("Christmas", "2012-12-25", 1)], "name string, holiday_date string, bank_holiday int")
    got = {row.date: (row.title, row.source) for row in cov.holiday_calendar(r, sheet).collect()}
    assert got == {dt.date(2016, 12, 25): ("Christmas_Day", "sheet"), D: ("Made-up Holiday", "feed")}
