"""Profiles and data-quality counts over trips."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.timeparse import hour_floor
from dockflow.session import ensure_checkpoint_dir

QUALITY_RULES = (
    "missing_start_ts", "missing_duration", "long_duration", "nonpositive_duration",
    "missing_origin", "missing_dest", "duplicate_row", "repeated_rental",
)


def trip_quality_report(trips: DataFrame, long_s: float = 3600.0) -> DataFrame:
    """Rows breaking each validation rule, per source file (rules with 0 rows omitted).

    Rows are dealt once, by rental or, without an id, by their content, so that
    equal rows and the files of a rental meet in one task. There they are sorted
    once, by file first: a rental's first row has its earliest file, and equal
    rows are neighbours. The sort can spill, so no task must hold its rows in memory.
    """
    dealt = trips.withColumn("_deal", F.coalesce("rental_id", F.xxhash64(*trips.columns))).repartition("_deal")
    content = ["source_file", *(c for c in trips.columns if c not in ("rental_id", "source_file"))]
    in_order = Window.partitionBy("_deal", "rental_id").orderBy(*content)
    # Equal rows share the rank of the first of them.
    copy = F.row_number().over(in_order) > F.rank().over(in_order)
    flagged = dealt.select("*", F.first("source_file", ignorenulls=True).over(in_order).alias("_first_file"), copy.alias("_copy"))
    d = F.col("duration_s")
    rules = {
        "missing_start_ts": F.col("start_ts").isNull(),
        "missing_duration": d.isNull(),
        "long_duration": F.coalesce(d >= F.lit(long_s), F.lit(False)),
        "nonpositive_duration": F.coalesce(d <= F.lit(0.0), F.lit(False)),
        "missing_origin": F.col("origin").isNull(),
        "missing_dest": F.col("dest").isNull(),
        "duplicate_row": F.col("_copy"),
        "repeated_rental": F.coalesce(F.col("rental_id").isNotNull()
                                      & (F.col("_first_file") < F.col("source_file")), F.lit(False)),
    }
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull())
    return (flagged.select("source_file", F.explode(broken).alias("rule"))
            .groupBy("source_file", "rule").agg(F.count(F.lit(1)).alias("rows")))


def trip_distinct_counts(trips: DataFrame) -> DataFrame:
    """Trip count and exact distinct counts of names, stations, bikes and start hours."""
    basic = trips.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("origin").alias("origins"),
        F.count_distinct("dest").alias("dests"),
        F.count_distinct("bike_id").alias("bikes"),
        F.count_distinct(hour_floor("start_ts")).alias("hours"),
    ).select(F.expr("stack(5, 'trips', trips, 'origins', origins, 'dests', dests, "
                    "'bikes', bikes, 'hours', hours) as (measure, value)"))
    stations = (trips.select(F.explode(F.array("origin", "dest")).alias("name"))
                .agg(F.count_distinct("name").alias("value"))
                .select(F.lit("stations").alias("measure"), "value"))
    return basic.unionByName(stations).select("measure", F.col("value").cast("bigint"))


def exact_quantiles_many(df: DataFrame, columns, probs, partitions: int | None = None) -> dict:
    """Exact quantiles of several columns, interpolated at position ``p (n - 1)``.

    Equal values are counted first, so a very common one is a single row. The
    (name, value, count) rows are range-partitioned and sorted once; sums of
    counts give each partition its offset within every column, and each task
    then picks the values at the wanted ranks while streaming its sorted rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    columns = list(columns)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("x"))
    values = (stacked.select("x.name", "x.v").where(F.col("v").isNotNull())
              .groupBy("name", "v").agg(F.count(F.lit(1)).alias("n")))
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (values.repartitionByRange(n_parts, "name", "v").sortWithinPartitions("name", "v")
               .withColumn("pid", F.spark_partition_id()))
    # Freeze the partitioning so both passes see the same range boundaries.
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("pid", "name").agg(F.sum("n").alias("c")).collect()
    totals, offsets = {c: 0 for c in columns}, {}
    for r in sorted(counts, key=lambda r: (r["name"], r["pid"])):
        offsets[(r["pid"], r["name"])] = totals[r["name"]]
        totals[r["name"]] += r["c"]
    wanted = {c: sorted({k for p in probs for k in (int(p * (totals[c] - 1)),
                                                    min(totals[c] - 1, int(p * (totals[c] - 1)) + 1))})
              for c in columns if totals[c] > 0}

    def pick(batches):
        seen = {}
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["pid"].iloc[0])
            for name, grp in pdf.groupby("name", sort=False):
                lo = seen.get(name, offsets[(pid, name)])
                ends = lo + grp["n"].to_numpy().cumsum()
                hi = int(ends[-1])
                hits = [k for k in wanted.get(name, ()) if lo <= k < hi]
                if hits:
                    vals = grp["v"].to_numpy()[ends.searchsorted(hits, side="right")]
                    yield pd.DataFrame({"name": name, "rank": hits, "v": vals})
                seen[name] = hi

    picked = {(r["name"], r["rank"]): r["v"]
              for r in ordered.mapInPandas(pick, "name string, rank long, v double").collect()}
    out = {}
    for c in columns:
        n = totals[c]
        out[c] = {}
        for p in probs:
            if n == 0:
                out[c][p] = None
                continue
            pos = p * (n - 1)
            lo = int(pos)
            hi = min(n - 1, lo + 1)
            out[c][p] = picked[(c, lo)] + (picked[(c, hi)] - picked[(c, lo)]) * (pos - lo)
    return out


def exact_quantiles(df: DataFrame, column: str, probs, partitions: int | None = None) -> dict:
    """Exact quantiles of one column (see :func:`exact_quantiles_many`)."""
    return exact_quantiles_many(df, [column], probs, partitions)[column]


PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("nulls", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("q25", T.DoubleType()),
    T.StructField("q50", T.DoubleType()),
    T.StructField("q75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def profile_columns(spark: SparkSession, df: DataFrame, columns) -> DataFrame:
    """count, nulls, mean, sample std, min, exact quartiles and max of numeric columns."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.count_if(v.isNull()).alias(f"{c}__nulls"),
                 F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__std"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    moments = df.agg(*aggs).first().asDict()
    quartiles = exact_quantiles_many(df, columns, (0.25, 0.5, 0.75))
    rows = []
    for c in columns:
        q = quartiles[c]
        std = moments[f"{c}__std"]
        rows.append((c, moments[f"{c}__count"], moments[f"{c}__nulls"], moments[f"{c}__mean"],
                     None if std is None or moments[f"{c}__count"] < 2 else float(std),
                     moments[f"{c}__min"], q[0.25], q[0.5], q[0.75], moments[f"{c}__max"]))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 duration per origin (rank error at most n / accuracy)."""
    q = F.percentile_approx("duration_s", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (trips.where(F.col("origin").isNotNull() & F.col("duration_s").isNotNull())
            .groupBy("origin")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("origin", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_bikes_daily(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog++ distinct bikes per start date."""
    return (trips.groupBy(F.to_date("start_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("bike_id", rsd).cast("bigint").alias("bikes")))
