"""Quality rules: reject texts whose make-up diverges from their language.

A language reference holds two histograms: characters by class, and the most
common words. A document is compared with its language by Jensen-Shannon
distance (square root of the divergence to base 2, from 0 for equal to 1 for
disjoint). Tables, symbol noise, shouting and repeated phrases lie far from
ordinary text; ordinary text of any length stays near, because the limit for
words allows for the sampling noise of short documents.

Only built-in functions are used, and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
#: One letter for each common word, after one that stands for every other word.
LETTERS = "-ABCDEFGHIJKLMNOPQRSTUVWX"
#: Bits that hold a place in a text; longer texts than 2**28 words do not fit a row.
PLACE_BITS = 28
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.17


@dataclass(frozen=True)
class Language:
    """Typical shares in per cent.

    classes: a-z, A-Z, digits, spaces, stops and commas, other ASCII, and the
    further bytes of letters outside ASCII. words: the 24 most common words.
    """

    classes: tuple[float, ...]
    words: dict[str, float]


def _shares(text: str) -> dict[str, float]:
    parts = text.split()
    return dict(zip(parts[::2], map(float, parts[1::2]), strict=True))


#: Rounded shares in everyday written text.
LANGUAGES = {
    "en": Language((77.5, 3, 0.5, 17, 1.5, 0.5, 0.01), _shares(
        "the 5.9 of 2.9 and 2.8 to 2.6 a 2.2 in 1.9 is 1.1 that 1.0 it 0.9 for 0.9 was 0.8 on 0.7 "
        "with 0.7 as 0.7 be 0.6 at 0.5 by 0.5 this 0.5 are 0.5 not 0.4 from 0.4 or 0.4 have 0.4 an 0.3")),
    "de": Language((77, 5.5, 0.5, 14, 1.5, 0.5, 1.5), _shares(
        "der 3.3 die 3.2 und 2.8 in 1.9 den 1.2 von 1.0 zu 1.0 das 1.0 mit 0.9 sich 0.8 des 0.8 auf 0.8 "
        "für 0.8 ist 0.8 im 0.8 dem 0.7 nicht 0.7 ein 0.7 eine 0.7 als 0.6 auch 0.6 es 0.6 an 0.5 er 0.4")),
    "fr": Language((75, 2.5, 0.5, 17, 1.5, 1, 3), _shares(
        "de 5.0 la 3.0 le 2.6 et 2.3 les 2.0 des 1.9 à 1.8 en 1.6 un 1.3 du 1.3 une 1.1 que 1.0 "
        "est 0.9 dans 0.9 qui 0.8 pour 0.8 il 0.7 par 0.6 au 0.6 a 0.6 ne 0.6 sur 0.6 se 0.5 plus 0.5")),
    "es": Language((76, 2.5, 0.5, 17, 1.5, 0.5, 2.5), _shares(
        "de 6.2 la 3.8 que 2.9 el 2.8 y 2.6 en 2.5 a 1.9 los 1.6 se 1.2 del 1.2 las 1.0 un 1.0 "
        "por 0.9 con 0.9 no 0.9 una 0.8 su 0.7 para 0.7 es 0.7 al 0.6 lo 0.6 como 0.5 más 0.4 o 0.4")),
}


def _reference(languages: dict[str, Language]) -> Column:
    """The reference of a row's language as a struct; null where there is none."""
    chosen = F.lit(None)
    for name, language in languages.items():
        classes = [x / sum(language.classes) for x in language.classes]
        words = [x / 100 for x in language.words.values()]
        value = F.struct(
            F.lit(list(language.words)).alias("common"), F.lit([*words, 1 - sum(words)]).alias("word_shares"), F.lit(classes).alias("class_shares")
        )
        chosen = F.when(F.col("lang") == name, value).otherwise(chosen)
    return chosen


def words_of(text: Column) -> Column:
    """Words between spaces and control characters."""
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add words, sizes and character classes of each text."""
    counted = (
        docs.withColumn("_text", F.coalesce("text", F.lit("")))
        .withColumn("_words", words_of(F.col("_text")))
        .withColumn("_joined", F.array_join("_words", ""))
        .withColumn("_no_lower", F.regexp_replace("_joined", "[a-z]+", ""))
        .withColumn("_no_upper", F.regexp_replace("_no_lower", "[A-Z]+", ""))
        .withColumn("_no_digits", F.regexp_replace("_no_upper", "[0-9]+", ""))
        .withColumn("_no_stops", F.regexp_replace("_no_digits", "[.,]+", ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length("_joined").cast("long"))
    )
    steps = ["_joined", "_no_lower", "_no_upper", "_no_digits", "_no_stops"]
    lower, upper, digits, stops = (F.length(a) - F.length(b) for a, b in zip(steps, steps[1:]))
    foreign = F.octet_length("_no_stops") - F.length("_no_stops")
    classes = [lower, upper, digits, F.length("_text") - F.length("_joined"), stops, F.length("_no_stops") - foreign, foreign]
    return counted.withColumn("_classes", F.array(*[F.greatest(c, F.lit(0)).cast("double") for c in classes])).drop(*steps)


def distance(counts: Column, total: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of a histogram of counts, which sum to ``total``, to one of shares."""

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    parts = F.zip_with(counts, reference, lambda c, q: part(c / total, q))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in three-word windows that the text holds twice or more."""
    window = lambda i: F.xxhash64(F.col("_words")[i], F.col("_words")[i + 1], F.col("_words")[i + 2])
    grams = F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), window))
    # Sorting plain longs is fast: the upper bits of a window's hash, then its place.
    order = F.when(
        F.size(F.array_distinct("_grams")) < F.size("_grams"),
        F.sort_array(F.transform("_grams", lambda g, i: F.shiftleft(F.shiftright(g, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long")))),
    )
    place = lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
    equal = lambda x, y: (F.shiftright(x, PLACE_BITS) == F.shiftright(y, PLACE_BITS)) & (F.get("_grams", place(x)) == F.get("_grams", place(y)))
    same = lambda x, i: equal(x, F.get("_order", i - 1)) | equal(x, F.get("_order", i + 1))
    covered = F.flatten(F.transform(F.filter("_order", same), lambda x: F.array(place(x), place(x) + 1, place(x) + 2)))
    return (
        docs.withColumn("_grams", grams).withColumn("_order", order)
        .withColumn("n_repeat_words", F.when(F.col("_order").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long"))
        .drop("_grams", "_order")
    )


def score_quality(docs: DataFrame, languages: dict[str, Language] = LANGUAGES) -> DataFrame:
    """Judge every document; returns all input rows and columns with the verdict added.

    Added columns: n_words, word_chars (code points in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words, class_distance, word_distance, base_failed (fewer than 50
    words, or over half of them in repeated windows) and kept.

    A null text is empty and fails. A null language, or one without a reference,
    has null distances and is judged by the base rules alone. Repeated rows are
    judged alike, each on its own. Input columns that bear an added name are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", "kept"]
    own = [c for c in docs.columns if c not in names]
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    letter = lambda w: F.substring(F.lit(LETTERS), F.array_position("_reference.common", F.lower(w)).cast("int") + 1, F.lit(1))
    count = lambda x: (F.length("_spoken") - F.length(F.replace("_spoken", x, F.lit("")))).cast("double")
    noise = F.sqrt(24 / (8 * F.log(F.lit(2.0)) * F.col("n_words")))
    judged = (
        _repeated_words(with_text_counts(docs.select(*own)))
        .withColumn("_lines", lines)
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_symbols", F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("_reference", F.when(F.col("n_words") > 0, _reference(languages)))
        .withColumn("_spoken", F.array_join(F.transform("_words", letter), ""))
        .withColumn("_counts", F.transform(F.lit([*LETTERS[1:], LETTERS[0]]), count))
        .withColumn("word_distance", distance(F.col("_counts"), F.col("n_words"), F.col("_reference.word_shares")))
        .withColumn("class_distance", distance(F.col("_classes"), F.aggregate("_classes", F.lit(0.0), lambda a, b: a + b), F.col("_reference.class_shares")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
            & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE + noise),
        )
    )
    # Inlining ends the run of steps: a filter on the result would otherwise be planned on all of them, written out.
    return judged.select(*own, F.inline(F.array(F.struct(*names))))
