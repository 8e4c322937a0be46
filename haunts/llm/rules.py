"""Keep documents that pass a set of quality rules, each tried only on what the rules before it let through.

The order of the rules changes nothing about the result, only how much work it
takes. So each rule is first tried on a few hundred documents: how long it takes
and how many it rejects. Rules that reject most per second come first. All rules
are Spark expressions and the cascade is one CASE expression, which Spark stops
evaluating at the first rule that fails.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents that rules are tried on to put them in order.
TRIED_DOCS = 400
MIN_WORDS = 20
#: Percent of a document's words that may lie in windows that the document repeats.
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

_SPACE = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\x0c\r"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words between ASCII white space."""
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def word_chars(text: Column) -> Column:
    """Characters that are no ASCII white space."""
    return F.char_length(F.translate(text, _BLANKS, "")).cast("long")


def symbols(text: Column) -> Column:
    """Characters that are among ``SYMBOLS``."""
    return (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")


def lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.translate(line, _BLANKS, "") != "")


def repeated_words(text_words: Column, window: int = WINDOW_WORDS) -> Column:
    """Words in windows of ``window`` words that occur more than once, the first occurrence included."""
    def covered(windows: Column) -> Column:
        """Sort the windows with their positions, so that equal ones are neighbours, and add up what they cover."""
        def positions(s: Column) -> Column:
            n = F.size(s) - 1
            pairs = F.zip_with(F.slice(s, 1, n), F.slice(s, 2, n), lambda a, b: F.when(
                a["h"] == b["h"], F.array(a["at"], b["at"])))
            return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

        def length(at: Column) -> Column:
            steps = F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at) - 1),
                               lambda a, b: F.least(b - a, F.lit(window)))
            return F.aggregate(steps, F.lit(window), lambda total, x: total + x)

        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return _with(order, lambda s: _with(positions(s), length))

    def joined(hashes: Column, words_each: int) -> Column:
        """Hashes of stretches twice as long, from those of ``words_each`` words from each position on."""
        return _with(hashes, lambda h: F.zip_with(F.slice(h, F.lit(1), F.size(h) - words_each), F.slice(
            h, F.lit(1 + words_each), F.size(h) - words_each), lambda a, b: F.xxhash64(a, b)))

    def count(w: Column) -> Column:
        windows, length = F.transform(w, lambda x: F.xxhash64(x)), 1
        while length < window:
            windows, length = joined(windows, length), 2 * length
        return F.when(F.size(w) <= window, 0).otherwise(_with(windows, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))

    if window < 1 or window & window - 1:
        raise ValueError("the length of a window must be a power of two")
    return _with(text_words, count).cast("long")


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, text and the columns of ``MEASURES``; null texts measure 0 throughout."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    of_words = _with(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    of_lines = _with(lines(text), lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    rows = docs.select("doc_id", text.alias("text"), of_words.alias("words"), of_lines.alias("lines"))
    measures = [F.col("words.n"), word_chars(F.col("text")), symbols(F.col("text")), F.col("lines.n"),
                F.col("lines.n") - F.col("lines.distinct"), F.col("words.repeated")]
    return rows.select("doc_id", "text", *[m.cast("long").alias(n) for n, m in zip(MEASURES, measures, strict=True)])


def _chars_left(removed: str) -> Column:
    return F.char_length(F.regexp_replace("text", removed, ""))


def _matches(pattern: str) -> Column:
    return F.size(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))


def quality_rules() -> dict[str, Column]:
    """Rules for prose in any script that separates words, as conditions that a bad text meets.

    They use ``text`` and what :func:`text_measures` adds to it.
    """
    n_words, n_lines = F.col("n_words"), F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "words are very short or very long on average": ~F.col("word_chars").between(3 * n_words, 12 * n_words),
        "more than one symbol for ten words": 10 * F.col("n_symbols") > n_words,
        "more than a third of the lines repeat earlier ones": 3 * F.col("n_dup_lines") > n_lines,
        "more than half of the letters are capitals": 2 * _chars_left(r"\P{Lu}+") > _chars_left(r"\P{L}+"),
        "less than two thirds of the characters are letters": 3 * _chars_left(r"\P{L}+") < 2 * F.col("word_chars"),
        "nearly all lines are list items": 10 * _matches(r"(?m)^[ \t]*[-*•‣●▪]") > 9 * n_lines,
        "more than a third of the lines break off": 3 * _matches(r"(?m)(?:\.\.\.|…)[ \t]*$") > n_lines,
    }


def cascade_order(docs: DataFrame, rules: Mapping[str, Column], tried: int = TRIED_DOCS) -> list[str]:
    """Names of the rules, those that reject most documents per second first.

    Each rule runs on the first ``tried`` rows of a fixed choice by hash, of
    which only the answers reach the driver. Spark reads no further than these
    rows, so this takes as long on a small table as on a large one.
    """
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)

    def run(rule: Column) -> tuple[float, int]:
        start = time.perf_counter()
        answers = some.select(rule.alias("bad")).limit(tried).collect()
        return time.perf_counter() - start, sum(bool(r.bad) for r in answers)

    reading = F.char_length("text") < 0
    run(reading)  # the first run also pays for starting up
    base, _ = run(reading)
    worth = {}
    for name, rule in rules.items():
        seconds, rejected = run(rule)
        worth[name] = (rejected + 0.5) / max(seconds - base, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def first_failed(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """The name of the first rule in ``order`` that rejects the row, null if none does."""
    out = F.lit(None).cast("string")
    for name in reversed(order):
        out = F.when(rules[name], F.lit(name)).otherwise(out)
    return out


def judge_texts(docs: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Measure every document and tell whether it passes the base rules and then the cascade.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and failed_rule (of the cascade; which of several failing
    rules it names depends on the order), one row per input row whatever its
    doc_id. A document fails the base rules with fewer than ``MIN_WORDS`` words
    or too many repeated ones; null and empty texts do. ``rules`` are conditions
    like those of :func:`quality_rules`.
    """
    rules = quality_rules() if rules is None else rules
    measured = text_measures(docs)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    failed_rule = first_failed(rules, cascade_order(measured, rules))
    judged = measured.withColumn("base_failed", base_failed).withColumn(
        "failed_rule", F.when(~F.col("base_failed"), failed_rule))
    return judged.select("doc_id", *[m for m in MEASURES if m != "n_lines"], "base_failed",
                         (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")


def judge_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules on every document of the ``documents`` table."""
    return judge_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
