"""Hand-kept calendar sheets: holidays, city events, school breaks and strikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.zones import CITYWIDE_ZONE, zone_of

# Titles of the older holiday sheet recoded to the feed's spelling.
SHEET_TITLE_RECODES = {
    "May Day (Early May Bank Holiday)": "Early_May_bank_holiday",
    "Spring Bank Holiday": "Spring_bank_holiday",
    "Summer Bank Holiday": "Summer_bank_holiday",
    "Christmas": "Christmas_Day",
    "New Year's Day": "New_Years_Day",
}

# Value of the latitude column that marks a city-wide event.
CITYWIDE_MARK = "London-wide"
CANCELLED_MARK = "Cancelled"


def clean_holiday_sheet(sheet: DataFrame, first_year: int = 2014, last_year: int = 2018) -> DataFrame:
    """Bank holidays of the sheet in ``first_year..last_year`` with titles recoded."""
    date = F.try_to_date("holiday_date", "yyyy-MM-dd")
    title = F.col("name")
    for old, new in SHEET_TITLE_RECODES.items():
        title = F.when(F.col("name") == old, F.lit(new)).otherwise(title)
    return (sheet.select(title.alias("title"), date.alias("date"), "bank_holiday")
            .where((F.col("bank_holiday") == 1) & F.year("date").between(first_year, last_year))
            .select("title", "date"))


def clean_events(events: DataFrame) -> DataFrame:
    """City events with every field present and not cancelled, with parsed dates and zone."""
    complete = events.na.drop(how="any", subset=["title", "start_date", "end_date", "location",
                                                 "latitude", "longitude"])
    citywide = F.col("latitude") == F.lit(CITYWIDE_MARK)
    lat = F.col("latitude").try_cast("double")
    lon = F.col("longitude").try_cast("double")
    return (complete.where(F.col("start_date") != F.lit(CANCELLED_MARK))
            .select("title",
                    F.try_to_date("start_date", "yyyy-MM-dd").alias("start_date"),
                    F.try_to_date("end_date", "yyyy-MM-dd").alias("end_date"),
                    "location",
                    F.when(~citywide, lat).alias("latitude"),
                    F.when(~citywide, lon).alias("longitude"),
                    citywide.alias("citywide"),
                    F.when(citywide, F.lit(CITYWIDE_ZONE)).otherwise(zone_of(lat, lon)).alias("zone")))


def dates_with_label(table: DataFrame, date_col: str, label_col: str) -> DataFrame:
    """One row per listed date with its smallest label; a repeated date counts once."""
    return (table.where(F.col(date_col).isNotNull())
            .groupBy(F.col(date_col).alias("date")).agg(F.min(label_col).alias(label_col)))


# Declared schemas of the calendar sheets when they arrive as CSV files.
CALENDAR_CSV_SCHEMAS = {
    "holiday_sheet": "name string, holiday_date string, bank_holiday int",
    "calendar_events": "title string, start_date string, end_date string, location string, "
                       "latitude string, longitude string",
    "school_breaks": "break_date date, school_holidays string",
    "strike_days": "strike_date date, strike string",
}


def read_calendar_csv(spark, path: str, kind: str) -> DataFrame:
    """Read one calendar sheet from CSV with its declared schema (header row skipped)."""
    return (spark.read.schema(CALENDAR_CSV_SCHEMAS[kind]).option("header", True)
            .option("dateFormat", "yyyy-MM-dd").csv(path))
