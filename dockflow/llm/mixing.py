"""Mixing sources to target weights.

Every document gets a random key from its id. Within a source, documents are
ranged by that key; prefix sums of their sizes, first over key ranges and then
within each range, tell where a source's budget ends. A budget above the
source's size repeats it in whole passes and cuts the last one. No source is
ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.llm.scratch import Scratch

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_PASSES = 2
#: Each source's keys are split into so many equal ranges.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has source and source_size. Sources in order of code points, null
    last, weigh ``weights``, repeating, and share ``share`` times all words. A
    source gives ``passes`` times its size at most; what it can't give is shared
    among the others by weight. Filling sources in order of size per weight finds
    the level at which none is above its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    limit = F.col("source_size").cast("double") * passes
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    filled = (
        sizes.withColumn("limit", limit).withColumn("weight", weight).withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("budget", share * F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        # The first source whose limit is above the level sets it for all that follow.
        .withColumn("place", F.row_number().over(fill))
        .withColumn("final", F.min(F.when(F.col("ratio") > F.col("level"), F.struct("place", "level"))).over(Window.partitionBy())["level"])
    )
    return filled.select("source", "source_size", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), "limit")).alias("target"))


def _spread(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - RANGE_BITS)


def plan_mix(sized: DataFrame, **options) -> DataFrame:
    """Add source_size, target and taken to documents that have source, size and key.

    ``taken`` counts the words a mix takes from a document, repeats included. The
    taken words of a source add up to its target, rounded down. Rows with equal
    keys are taken in order of size.
    """
    ranges = sized.groupBy("source", _spread(F.col("key")).alias("range")).agg(F.sum("size").alias("range_size"))
    ranges = Scratch(sized.sparkSession, "mixing").write(ranges, "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), **options)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("source").alias("_source"), F.col("range").alias("_range"), "before", "source_size", "target")
    )
    within = Window.partitionBy("source", "_range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.floor("target") - whole * F.col("source_size")
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return (
        sized.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (_spread(F.col("key")) == F.col("_range")))
        .withColumn("taken", (whole * F.col("size") + F.least("size", F.greatest(left - start, F.lit(0)))).cast("long"))
        .drop("_source", "_range", "before")
    )


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add size (words between spaces and control characters) and the random key.

    The key comes from doc_id, or from the text where there is no id.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.withColumn("size", size).withColumn("key", F.xxhash64(F.coalesce(F.col("doc_id"), F.xxhash64("text"))))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document a mix by source takes.

    Returns doc_id, source, size, source_size, target and taken, one row per input
    row. Null texts have size 0; documents without a source form one of their own.
    """
    sized = Scratch(docs.sparkSession, "mixing").write(with_sizes(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    return plan_mix(sized, **options).select("doc_id", "source", "size", "source_size", "target", "taken")


def source_cuts(sized: DataFrame, **options) -> DataFrame:
    """Where each source's last pass ends, one row per source.

    ``sized`` has source, size and key, a whole number from 0 on. Returns source, passes (taken whole), cut and
    share: the last pass takes the documents with keys below ``cut``, and that share of those at it. Without
    a cut it takes all.
    """
    groups = sized.groupBy("source", "key").agg(F.sum("size").alias("size"))
    planned = plan_mix(Scratch(sized.sparkSession, "mixing").write(groups, "sizes"), **options)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    share = F.col("taken") / F.greatest("size", F.lit(1)) - F.col("passes")
    part = planned.withColumn("passes", passes).withColumn("share", share).where("size > 0 or source_size = 0")
    cut = F.min(F.when(F.col("share") < 1, F.struct("key", "share")))
    return part.groupBy("source").agg(F.max("passes").alias("passes"), cut.alias("cut")).select("source", "passes", F.col("cut.key").alias("cut"), "cut.share")


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as its words are taken, whole.

    Only sizes are sorted and summed; texts stay where they are. What the last pass takes in part is taken whole from
    half its words on, so a source's words differ from its target by half a document at most. Of equal rows at the
    end of a pass as many are taken as fit. Documents without words go with the random keys of
    their sources; a source without any words is left out. Columns of any name pass through.
    """
    key = F.shiftrightunsigned(F.xxhash64("document.doc_id", "document.text"), 1)
    packed = docs.select(F.struct(*docs.columns).alias("document")).select("document", F.col("document.source").alias("source"), key.alias("key"))
    size = F.coalesce(F.regexp_count("document.text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    cuts = source_cuts(packed.select("source", "key", size.alias("size")), **options).withColumnRenamed("source", "cut_source")
    cuts = Scratch(docs.sparkSession, "mixing").write(cuts, "cuts")
    placed = packed.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
    whole = placed.where("cut is null or key <> cut").select("document", (F.col("passes") + F.coalesce(F.col("key") < F.col("cut"), F.lit(True)).cast("int")).alias("copies"))
    last = placed.where("key = cut").groupBy("document", "passes", "share").agg(F.count("*").alias("n"))
    last = last.select("document", F.col("passes") * F.col("n") + F.round(F.col("share") * F.col("n")))
    return whole.unionAll(last).select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("document.*")
