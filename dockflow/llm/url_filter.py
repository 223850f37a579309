"""URL filters over time: was a page's host listed when the page was fetched?

Dated list entries become validity intervals. A capture is judged by the
entries that were active at its fetch time, for its host and the domains above
it. Lists meet distinct hosts first, so a host with very many captures is
looked up once, and captures only join one row per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.llm.scratch import Scratch


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL without a closing dot; null where there is none."""
    host = F.rtrim(F.lower(F.try_parse_url(F.trim(url), F.lit("HOST"))), F.lit("."))
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and every domain above it that has a dot."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes into intervals: domain, category, since (inclusive), until (exclusive; null if still active).

    ``entries`` has domain, category, listed (true: added, false: removed) and
    changed_at. Of several changes at one time an addition wins. Rows without a
    domain, time or decision say nothing.
    """
    changes = (
        entries.select(F.lower("domain").alias("domain"), "category", "listed", "changed_at").dropna(subset=["domain", "listed", "changed_at"])
        .groupBy("domain", "category", "changed_at").agg(F.max("listed").alias("listed"))
    )
    history = Window.partitionBy("domain", "category").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("listed").over(history)).where(F.col("listed") != F.coalesce("before", F.lit(False)))
    return turns.withColumn("until", F.lead("changed_at").over(history)).where("listed").select("domain", "category", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the listings in force at each capture's fetch time.

    ``captures`` has url and fetched_at; all its rows and columns are kept. Added
    columns replace those of the same name: host, categories (sorted, those of the
    active entries; an entry without a category counts as "listed") and blocked. A
    capture without a host or fetch time is never blocked.
    """
    scratch = Scratch(captures.sparkSession, "url-filter")
    own = [c for c in captures.columns if c not in ("host", "categories", "blocked")]
    placed = captures.select(*own, host_of(F.col("url")).alias("host"))
    hosts = placed.select("host").where("host is not null").distinct()
    intervals = validity_intervals(entries.withColumn("category", F.coalesce("category", F.lit("listed"))))
    listed = (
        hosts.select("host", F.explode(domains_of(F.col("host"))).alias("domain")).join(intervals, "domain")
        .groupBy("host").agg(F.collect_set(F.struct("category", "since", "until")).alias("_intervals"))
    )
    listed = scratch.write(listed, "listed-hosts")
    active = F.filter("_intervals", lambda x: (x["since"] <= F.col("fetched_at")) & (x["until"].isNull() | (F.col("fetched_at") < x["until"])))
    categories = F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda x: x["category"]))), F.array().cast("array<string>"))
    joined = placed.join(listed, "host", "left").withColumn("categories", categories)
    return joined.select(*own, "host", "categories", (F.size("categories") > 0).alias("blocked"))
