"""Trip extracts: the file manifest, the three header layouts and one trip schema.

The operator keeps every raw column as text, the way the weekly CSV extracts
arrive, and harmonises the three layouts by name:

* classic: ``rental_id, duration, bike_id, start_date, end_date,
  startstation_id, startstation_name, endstation_id, endstation_name``
* variant: as classic with ``duration_seconds`` and ``start_station_id``,
  ``start_station_name``, ``end_station_id``, ``end_station_name``
* e-bike: ``number, start_date, end_date, start_station_number,
  start_station, end_station_number, end_station, bike_number, bike_model,
  total_duration, total_duration_ms``
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.text import trim_ws
from dockflow.functions.timeparse import parse_trip_timestamp

# Header layouts of the weekly extracts, by canonical raw column name.
CLASSIC_COLUMNS = (
    "rental_id", "duration", "bike_id", "start_date", "end_date",
    "startstation_id", "startstation_name", "endstation_id", "endstation_name",
)
VARIANT_COLUMNS = (
    "rental_id", "duration_seconds", "bike_id", "start_date", "end_date",
    "start_station_id", "start_station_name", "end_station_id", "end_station_name",
)
EBIKE_COLUMNS = (
    "number", "start_date", "end_date", "start_station_number", "start_station",
    "end_station_number", "end_station", "bike_number", "bike_model",
    "total_duration", "total_duration_ms",
)
LAYOUTS = {"classic": CLASSIC_COLUMNS, "variant": VARIANT_COLUMNS, "ebike": EBIKE_COLUMNS}

RAW_COLUMNS = tuple(dict.fromkeys(("source_file",) + CLASSIC_COLUMNS + VARIANT_COLUMNS + EBIKE_COLUMNS))
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

TRIP_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("bike_id", T.LongType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("origin_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest_id", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("source_file", T.StringType()),
])
TRIP_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)


def manifest_csv_keys(manifest: DataFrame) -> DataFrame:
    """Trip extract keys of a bucket listing: trimmed entries ending in ``.csv``."""
    key = trim_ws("entry")
    return (manifest.select(key.alias("source_file"))
            .where(F.lower("source_file").endswith(".csv"))
            .distinct())


def harmonize_trips(raw: DataFrame) -> DataFrame:
    """Map raw rows of any layout onto the trip schema (quarantine not applied).

    Durations are seconds; the e-bike layout's milliseconds are divided
    exactly. Station ids and names keep their text as given. Unparseable
    numbers and times give null.
    """
    cols = set(raw.columns)

    def pick(*names):
        present = [F.col(n) for n in names if n in cols]
        return F.coalesce(*present) if len(present) > 1 else (present[0] if present else F.lit(None).cast("string"))

    def num(name, kind):
        return F.expr(f"try_cast(`{name}` as {kind})") if name in cols else F.lit(None).cast(kind)

    return raw.select(
        F.coalesce(num("rental_id", "bigint"), num("number", "bigint")).alias("rental_id"),
        F.coalesce(num("duration", "double"), num("duration_seconds", "double"),
                   num("total_duration_ms", "double") / F.lit(1000.0)).alias("duration_s"),
        F.coalesce(num("bike_id", "bigint"), num("bike_number", "bigint")).alias("bike_id"),
        parse_trip_timestamp(pick("start_date")).alias("start_ts"),
        parse_trip_timestamp(pick("end_date")).alias("end_ts"),
        pick("startstation_id", "start_station_id", "start_station_number").alias("origin_id"),
        pick("startstation_name", "start_station_name", "start_station").alias("origin"),
        pick("endstation_id", "end_station_id", "end_station_number").alias("dest_id"),
        pick("endstation_name", "end_station_name", "end_station").alias("dest"),
        F.col("source_file"),
    )


def listed_rows(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Raw rows whose file the manifest lists as a ``.csv`` extract.

    The manifest holds one row per file; Spark broadcasts it while it is small.
    """
    return raw.join(manifest_csv_keys(manifest), "source_file", "left_semi")


def split_quarantine(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trips with a start time, rows whose start time could not be parsed)."""
    return trips.where(F.col("start_ts").isNotNull()), trips.where(F.col("start_ts").isNull())


def _place(uri):
    """Decoded path of a file. Names come as URIs, in which a plus sign stands for itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _first_line(spark: SparkSession, file: str) -> str:
    """The first line of a file, wherever Spark can read it; the rest is not fetched."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def header_columns(line: str) -> tuple[str, ...]:
    """Names in a header line, in lower case with ``_`` for other signs, so ``Start date`` is ``start_date``.

    Names that no layout has, and missing ones, are empty.
    """
    names = next(csv.reader([line.removeprefix("\ufeff")]), [])
    plain = (re.sub("[^a-z0-9]+", "_", name.lower()).strip("_") for name in names)
    return tuple(name if name in RAW_COLUMNS else "" for name in plain)


def trip_csv_headers(spark: SparkSession, root: str) -> dict[tuple[str, ...], list[str]]:
    """CSV extracts anywhere below ``root``, grouped by the columns that their headers name.

    Only the first line of each file is read, many files at a time. Raises ``ValueError`` if a
    file names no known column.
    """
    listing = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]").text(root)
    files = sorted(unquote(uri) for uri in listing.inputFiles())
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: header_columns(_first_line(spark, file)), files))
    unknown = [file for file, columns in zip(files, headers) if not any(columns)]
    if unknown:
        raise ValueError(f"{len(unknown)} CSV files below {root} have no known header, such as {unknown[0]}")
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, columns in zip(files, headers):
        by_header.setdefault(columns, []).append(file)
    return by_header


def load_trip_csvs(spark: SparkSession, root: str) -> DataFrame:
    """Read all CSV extracts below ``root``, whatever their header, into the raw text schema."""
    return _read_by_header(spark, root, trip_csv_headers(spark, root))


def read_trip_csv(spark: SparkSession, root: str, paths_by_layout: dict[str, list[str]]) -> DataFrame:
    """Read CSV extracts that are already grouped by header layout into the raw text schema."""
    return _read_by_header(spark, root, {LAYOUTS[layout]: paths for layout, paths in paths_by_layout.items() if paths})


def _read_by_header(spark: SparkSession, root: str, paths_by_header: dict[tuple[str, ...], list[str]]) -> DataFrame:
    """Union of one read per header, since a CSV read binds columns by position.

    Columns that a header lacks are null, as are empty fields; columns without a known name are dropped. Quoted
    fields may hold commas, line breaks and doubled quotes, so a file is read by one task; weekly extracts are small
    enough for that. ``root`` is the bucket's folder: ``source_file`` is the path below it, as the bucket
    listing has it.
    """
    out = spark.createDataFrame([], RAW_SCHEMA)
    below = unquote(urlsplit(root).path if "://" in root or root.startswith("file:") else root).rstrip("/") + "/"
    for columns, paths in paths_by_header.items():
        schema = T.StructType([T.StructField(c or f"unnamed {i}", T.StringType()) for i, c in enumerate(columns)])
        reader = spark.read.schema(schema).options(header=True, enforceSchema=True, multiLine=True, quote='"', escape='"')
        rows = reader.csv(paths).select(
            *[F.nullif(F.col(c), F.lit("")).alias(c) for c in dict.fromkeys(columns) if c],
            F.substring_index(_place(F.col("_metadata.file_path")), below, -1).alias("source_file"),
        )
        out = out.unionByName(rows, allowMissingColumns=True)
    return out
