"""Statistics of texts as Spark column expressions.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Null texts count as empty, and every
share of an empty text is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _count_of(text: Column, characters: str) -> Column:
    """Characters of ``text`` in the class ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def with_word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over the words and lines of ``text``, in place of ``text``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (characters such as # or |), ``n_upper`` (capital letters),
    ``n_exclaims``, ``n_digits``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier line), ``n_distinct_words``
    and ``n_repeat_words`` (words in three-word runs that occur twice or more,
    the first occurrence included).
    """
    value = F.coalesce(F.col(text), F.lit(""))
    keep = [F.col(c) for c in docs.columns if c != text]
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        *keep, words_of(value).alias("_words"), lines.alias("_lines"),
        F.length(F.regexp_replace(value, SPACES, "")).cast("long").alias("word_chars"),
        _count_of(value, SYMBOLS).alias("n_symbols"), _count_of(value, r"\p{Lu}").alias("n_upper"),
        _count_of(value, "!").alias("n_exclaims"), _count_of(value, "0-9").alias("n_digits"))
    # Runs of three words with their places, sorted so that equal runs are neighbours.
    starts = F.when(F.size("_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3))
    run = F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("run"),
        i.alias("place")))
    counted = counted.select(
        "*", F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        F.sort_array(F.coalesce(run, F.array())).alias("_runs")).drop("_words", "_lines")
    repeated = F.filter("_runs", lambda x, i: (
        F.coalesce(F.get("_runs", i + 1)["run"] == x["run"], F.lit(False))
        | F.coalesce(F.when(i > 0, F.get("_runs", i - 1)["run"]) == x["run"], F.lit(False))))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda x: F.array(x["place"], x["place"] + 1, x["place"] + 2))))
    return counted.withColumn("n_repeat_words", F.size(covered).cast("long")).drop("_runs")


def share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
