"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is an expression of built-in functions, so a document is judged
in the scan that reads it, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

# Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with", "are", "this",
    "der", "die", "das", "und", "ist", "von", "den", "zu", "des", "ein", "eine", "im",
    "le", "la", "les", "et", "de", "un", "une", "du", "en", "que", "est", "pour",
    "el", "los", "las", "y", "por", "una", "del", "se", "al", "con",
)

LANGUAGES = ("en", "de", "fr", "es")

# Measure, least and greatest value a good text may have. A bound of None is open.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 14.0),     # length
    ("symbols_per_word", None, 0.1),    # symbols
    ("stop_word_share", 0.04, None),    # stop words, one more than counted so that short texts pass
    ("repeated_line_share", None, 0.5),  # lines
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more.

    Windows are compared by a 64-bit hash of their words, sorted so that equal
    ones are neighbours: time grows as n log n with the text.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - size),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))

    def starts(s: Column) -> Column:
        return F.sort_array(F.array_compact(F.transform(s, lambda x, i: F.when(
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"]))))

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda x, i: F.least(
            F.lit(size), F.coalesce(x - F.get(p, i - 1), F.lit(size)))), F.lit(0), lambda a, x: a + x)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(let(placed, lambda s: let(starts(s), covered))))

    return F.when(F.size(words) >= size, let(words, lambda w: let(windows(w), count))).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """The counts the rules use, one row per document, beside ``doc_id``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    lang = F.lit(None).cast("string")
    if "lang" in docs.columns:                      # "en-GB" counts as "en", an empty name as none
        lang = F.nullif(F.regexp_extract(F.lower(F.col("lang").cast("string")), "^[a-z]*", 0), F.lit(""))
    return docs.select("doc_id", F.explode(F.array(F.struct(
        text.alias("text"), words.alias("words"), lines.alias("lines"),
        F.coalesce(lang.isin(*LANGUAGES), F.lit(True)).alias("listed")))).alias("t")).select(
        "doc_id", "t.listed",
        F.char_length(F.regexp_replace("t.text", r"[\P{L}\p{IsLatin}]+", "")).cast("long").alias("n_other_letters"),
        F.size("t.words").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("t.text", SPACE, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("t.text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("t.lines") - F.size(F.array_distinct("t.lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("t.words")).cast("long").alias("n_repeat_words"),
        F.size("t.lines").cast("long").alias("n_lines"),
        F.size(F.filter("t.words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"))


def verdict(thresholds: tuple = THRESHOLDS) -> Column:
    """True if every measure lies within its bounds; the counts must be columns.

    Stop words only count against texts that may be in a language they are known for: not
    if ``lang`` names another, nor if most characters are letters of another script.
    """
    words = F.greatest("n_words", F.lit(1))
    known = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": (F.col("n_stop_words") + 1) / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    unlisted = ~F.col("listed") | (2 * F.col("n_other_letters") > F.col("word_chars"))
    good = F.lit(True)
    for name, low, high in thresholds:
        free = unlisted if name == "stop_word_share" else F.lit(False)
        if low is not None:
            good = good & (free | (known[name] >= low))
        if high is not None:
            good = good & (free | (known[name] <= high))
    return good


def judge(docs: DataFrame, thresholds: tuple = THRESHOLDS) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 10 words, or over a fifth of them
    in repeated windows), ``kept``, then the counts of lines and stop words.
    One row per row of ``docs``; a null text counts as empty and fails.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(thresholds)).alias("kept"),
        "n_lines", "n_stop_words")
