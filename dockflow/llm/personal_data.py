"""Personal data by bootstrapped contextual extraction.

Emails, IP addresses, card and phone numbers of well-known form are found by
pattern and serve as seeds. The words before seeds become lexical patterns:
what follows "call me on" is a phone number, whatever its form. Patterns and the
number-like strings that follow them form a graph. Patterns are scored by the
strings they lead to, strings by their patterns, in turns; strings that only
high-confidence patterns lead to are reported as well.

Only built-in functions are used. Texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.scratch import Scratch

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive repeats and the look-behind keep long runs of characters linear; the matches are those of the plain patterns.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Groups of digits, five digits or more in all, with single signs, spaces or brackets between them.
_GROUPS = r"(?=(?:[^A-Za-z0-9]{0,3}[0-9]){5})\(?[0-9]{1,5}(?:(?:[-./\x20]\(?|\)[-./\x20]?|\()[0-9]{2,8}){1,5}(?![-/]?[A-Za-z0-9]|\.[0-9])"
#: Other strings that may identify somebody: such groups, or up to four letters, then digits with few other signs.
NUMBER_LIKE = rf"(?<![A-Za-z0-9.])(?:{_GROUPS}|[A-Za-z]{{0,4}}[0-9](?:[-./]?[A-Za-z0-9]){{4,30}}+(?![A-Za-z0-9]))"
#: Different seeds that a pattern must lead to, and the share of its strings they must be.
MIN_SEEDS = 5
CONFIDENCE = 0.8
ROUNDS = 3
_CHUNK = 256


def running_starts(steps: Column) -> Column:
    """Sum of all earlier numbers for each element of an array, by chunks so that long arrays stay cheap."""
    append = lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x)
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / _CHUNK).cast("int")), lambda c: F.slice(steps, c * _CHUNK + 1, _CHUNK))
    inner = F.transform(chunks, lambda c: F.aggregate(c, F.array(F.lit(0)), append))
    base = F.aggregate(inner, F.array(F.lit(0)), lambda sums, c: append(sums, F.element_at(c, -1)))
    return F.flatten(F.transform(inner, lambda c, i: F.transform(F.slice(c, 1, F.size(c) - 1), lambda x: x + F.get(base, i))))


def _matches(docs: DataFrame, name: str, pattern: str, possible: Column) -> DataFrame:
    """Add an array of structs (start, end, match, before) for a pattern; empty where none is possible."""
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    found = (
        docs.withColumn("_found", F.when(possible, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))))
        .withColumn("_gaps", F.when(F.size("_found") > 0, F.split("_text", pattern)))
        .withColumn("_steps", F.zip_with("_found", F.slice("_gaps", 1, F.size("_found")), lambda m, g: F.length(m) + F.length(g)))
        .withColumn("_starts", F.when(F.size("_found") > 0, running_starts(F.col("_steps"))))
    )

    def span(match: Column, i: Column) -> Column:
        gap = F.get("_gaps", i)
        start = F.get("_starts", i) + F.length(gap)
        return F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match"), F.right(gap, F.lit(40)).alias("before"))

    return found.withColumn(name, F.coalesce(F.when(F.size("_found") > 0, F.transform("_found", span)), empty)).drop("_found", "_gaps", "_steps", "_starts")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    places = F.split(F.reverse(digits), "")

    def value(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.filter(places, lambda d: d != ""), value), F.lit(0), lambda a, b: a + b) % 10 == 0


_VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False))),
    "card": lambda m: F.when(F.length(_digits(m)).between(14, 19), _passes_luhn(_digits(m))).otherwise(False),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _valid(kind: str):
    return lambda x: _VALID[kind](x["match"])


def _tagged(kind: int):
    parts = lambda x: [x["start"].alias("start"), F.lit(kind).alias("kind"), *[x[c].alias(c) for c in ("end", "match", "before")]]
    return lambda x: F.struct(*parts(x))


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind


def find_seeds(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the well-formed personal data of each text, and ``others``, its further number-like strings."""
    docs = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_numbers", F.rlike("_text", F.lit("[0-9]")))
    possible = {"email": F.contains("_text", F.lit("@")), "phone": F.contains("_text", F.lit("+")) & F.col("_numbers")}
    for kind in KINDS:
        docs = _matches(docs, f"_{kind}", PATTERNS[kind], possible.get(kind, F.col("_numbers")))
        docs = docs.withColumn(f"_{kind}", F.filter(f"_{kind}", _valid(kind)))
    docs = _matches(docs, "_others", NUMBER_LIKE, F.col("_numbers"))
    docs = docs.withColumn("spans", F.sort_array(F.concat(*[F.transform(f"_{k}", _tagged(i)) for i, k in enumerate(KINDS)])))
    apart = lambda x: ~F.exists("spans", lambda s: (s["start"] < x["end"]) & (s["end"] > x["start"]))
    return docs.withColumn("others", F.filter("_others", apart)).drop("_text", "_numbers", "_others", *[f"_{k}" for k in KINDS])


def _contexts(before: Column) -> Column:
    """Patterns of a string: the last word before it, and the last two."""
    words = F.filter(F.split(F.lower(before), r"[^\p{L}]+"), lambda w: w != "")
    last = lambda n: F.array_join(F.slice(words, -n, n), " ")
    return F.when(F.size(words) >= 2, F.array(last(1), last(2))).when(F.size(words) == 1, F.array(F.element_at(words, -1))).otherwise(F.array().cast("array<string>"))


def discover(found: DataFrame, scratch: Scratch) -> DataFrame:
    """Further identifiers as (row, start, kind, end), from the seeds and other strings in ``found``."""
    seeds = found.select(F.explode("spans").alias("s")).select("s.kind", "s.match", F.explode(_contexts(F.col("s.before"))).alias("pattern"))
    others = found.select("row", F.explode("others").alias("s")).select("row", "s.start", "s.end", "s.match", _contexts(F.col("s.before")).alias("patterns"))
    others = scratch.write(others.where(F.size("patterns") > 0), "others")
    edges = others.select("match", F.explode("patterns").alias("pattern")).distinct()
    # Patterns without enough seeds can never count, which leaves a small graph.
    known = scratch.write(
        seeds.distinct().groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS), "patterns"
    )
    edges = scratch.write(edges.join(known.select("pattern").distinct(), "pattern"), "edges")
    scores = edges.select("match", F.lit(0).alias("kind"), F.lit(0.0).alias("score")).limit(0)
    leads = known.groupBy("pattern").agg(F.sum("seeds").alias("all_seeds"))
    strings = edges.groupBy("pattern").agg(F.count("*").alias("strings"))
    totals = scratch.write(leads.join(strings, "pattern"), "totals")
    for _ in range(ROUNDS):
        gained = edges.join(scores, "match").groupBy("pattern", "kind").agg(F.sum("score").alias("gained"))
        rated = (
            known.join(totals, "pattern").join(gained, ["pattern", "kind"], "left")
            .withColumn("trust", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("all_seeds") + F.col("strings")))
        )
        # A string is as credible as its best pattern; half-trusted patterns lend weight but decide nothing.
        rated = edges.join(rated.where("trust >= 0.5"), "pattern").groupBy("match", "kind").agg(F.max("trust").alias("score"))
        scores = scratch.write(rated, "scores")
    best = scores.where(F.col("score") >= CONFIDENCE).groupBy("match").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))
    return others.join(best, "match").select("row", "start", "kind", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    Returns one row per input row: doc_id; n_email, n_ip, n_card and n_phone, the
    well-formed ones; base_sha256 of their list ``kind:start:end``, by start and
    then kind, comma-joined; and ``spans``, the same list with the strings that
    contexts reveal. Places count code points, ends are exclusive. A null or empty
    text has none. Repeated rows give equal results and count once as evidence.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    found = scratch.write(find_seeds(docs.select("doc_id", "text")).drop("text").withColumn("row", F.monotonically_increasing_id()), "seeds")
    more = discover(found, scratch).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.lit(KINDS), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    counts = [F.size(F.filter("spans", _of_kind(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    joined = found.select("row", "doc_id", *counts, base.alias("base")).join(more, "row", "left")
    every = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", F.col("more"))))
    return joined.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(every).alias("spans"))
