"""Quality rules: word statistics and divergence from a language's usual text.

SQL functions count every document in one pass.  Its shares of character
classes and its shares of the language's most common words and of all other
words are then compared
with those of all sound documents in the same language.  The distance is
Jensen and Shannon's: the square root of their divergence in bits, from 0 to 1.
Texts too short for a steady histogram are not judged by it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgelog.llm.store import saved

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Characters that a text needs before its character classes are judged, and
#: words that it needs before the shares of common words are.
MIN_CHARS = 200
MIN_JUDGED_WORDS = 200
MAX_CLASS_DISTANCE = 0.28
#: Where a fifth to a quarter of the usual words are common ones, a text without any is 0.33 to 0.37 away.
MAX_WORD_DISTANCE = 0.27

#: Common words by language.  Texts in other languages are compared by
#: character classes alone.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more in the text.

    A window becomes one number: its hash in the high bits and its place in the
    low ones, as many as the text needs.  Sorted, equal windows are neighbours.
    """
    def count(w: Column) -> Column:
        last = F.size(w) - 2
        bits = F.length(F.bin(last))
        shift = lambda name, x: F.call_function(name, x, bits)
        window = lambda i: F.call_function(
            "shiftleft", F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)), bits) + i
        hashed = F.sort_array(F.transform(F.sequence(F.lit(1), last), window))
        again = lambda s: F.filter(s, lambda x, j: (
            (shift("shiftright", x) == shift("shiftright", F.get(s, j + 1)))
            | (shift("shiftright", x) == shift("shiftright", F.get(s, j - 1)))))
        place = lambda x: x - F.call_function("shiftleft", shift("shiftright", x), bits)
        covered = lambda x: _bound(place(x), lambda p: F.array(p, p + 1, p + 2))
        return F.size(F.array_distinct(F.flatten(F.transform(_bound(hashed, again), covered))))
    return F.when(F.size(words) < 4, 0).otherwise(_bound(words, count)).cast("long")


def _common(text: Column, lang: Column) -> Column:
    """How often each common word of the text's language occurs; null for other languages."""
    def each(common: list[str]) -> Callable[[Column], Column]:
        return lambda found: F.array(
            *[(F.size(found) - F.size(F.array_remove(found, w))).cast("long") for w in common])

    counts = F.lit(None).cast("array<long>")
    for code, common in COMMON_WORDS.items():
        found = F.regexp_extract_all(F.lower(text), F.lit(rf"(?<!\p{{L}})(?:{'|'.join(common)})(?!\p{{L}})"),
                                     F.lit(0))
        counts = F.when(lang == code, _bound(found, each(common))).otherwise(counts)
    return counts


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of each document (doc_id, text, lang): words, symbols, repeats and histograms."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id", F.col("lang"),
        F.length(text).cast("long").alias("n_chars"),
        _bound(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("of_words"),
        _matches(text, SYMBOLS).cast("long").alias("n_symbols"),
        _bound(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        _matches(text, r"\p{Ll}+").cast("long").alias("lower"),
        _matches(text, r"\p{Lu}+").cast("long").alias("upper"),
        _matches(text, r"\p{Nd}+").cast("long").alias("digits"),
        _common(text, F.col("lang")).alias("common"))
    spaces = F.col("n_chars") - F.col("of_words.word_chars")
    known = F.col("lower") + F.col("upper") + F.col("digits") + F.col("n_symbols") + spaces
    others = F.greatest(F.lit(0), F.col("of_words.n_words") - F.aggregate("common", F.lit(0).cast("long"), lambda a, x: a + x))
    return counted.select(
        "doc_id", "lang", "of_words.*", "n_symbols", "n_dup_lines", F.concat("common", F.array(others)).alias("common"),
        F.array("lower", "upper", "digits", "n_symbols", spaces, F.col("n_chars") - known).alias("classes"))


def distance(counts: Column, usual: Column) -> Column:
    """Jensen-Shannon distance of two histograms; null if either is empty or null."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda a, x: a + x)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    both = lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2)
    sums = F.struct(total(counts).alias("p"), total(usual).alias("q"))
    return _bound(sums, lambda s: F.when((s.p > 0) & (s.q > 0), F.sqrt(F.greatest(F.lit(0.0), total(
        F.zip_with(counts, usual, lambda p, q: both(p / s.p, q / s.q))) / 2))))


def judged(docs: DataFrame, max_class_distance: float = MAX_CLASS_DISTANCE,
           max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """All counts of each document, its distances and whether it is kept.

    A null or empty text has no words and fails.  Documents with a null lang are
    compared with one another.  Equal rows are judged alike, each on its own.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    counted = saved(text_counts(docs).withColumn("base_failed", failed), "text-counts")
    sums = lambda name, n: F.array(*[F.sum(F.col(name)[i]).cast("double") for i in range(n)])
    usual = counted.where("not base_failed").groupBy(F.col("lang").alias("usual_lang")).agg(
        sums("classes", 6).alias("usual_classes"), sums("common", 13).alias("usual_common"))
    size = F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x)
    guarded = lambda name, enough: F.when(enough, distance(
        F.col(name).cast("array<double>"), F.col(f"usual_{name}")))
    return (counted.join(usual, F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
            .withColumn("class_distance", guarded("classes", size >= MIN_CHARS))
            .withColumn("word_distance", guarded("common", F.col("n_words") >= MIN_JUDGED_WORDS))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
                        & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance))
            .drop("usual_lang", "usual_classes", "usual_common"))
