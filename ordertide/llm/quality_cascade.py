"""Quality rules in a cascade ordered by what each rule rejects for its cost.

A document is dropped as soon as one rule fails, so the later rules never see
it. On a small sample of raw texts, every rule is timed and its share of failures
counted; rules then run in descending order of rejections per second, so costly
ones only see what the others leave. The order decides how much work is done,
never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import ASCII_SPACE, documents, spread

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for a text that has to go; null counts as false."""

    name: str
    fails: Column


def words(text: Column) -> Column:
    """The words of a text, an empty array for null or blank text."""
    inner = F.btrim(text, F.lit(ASCII_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.coalesce(F.split(inner, r"[\x20\x09-\x0D]+"), F.array().cast("array<string>"))
    )


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def windows_by_content(tokens: Column) -> Column:
    """Every window of three words as (hash, place), equal windows side by side."""
    hashed = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.struct(F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("hash"), i.alias("at")),
    )
    return F.when(F.size(tokens) >= 3, F.sort_array(hashed))


def places_repeated(windows: Column) -> Column:
    """Where the windows that occur twice or more begin, in ascending order."""
    twice = F.filter(
        windows,
        lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"]),
    )
    return F.sort_array(F.transform(twice, lambda w: w["at"]))


def words_covered(places: Column) -> Column:
    """Words in at least one of the three-word windows that begin at ``places``."""
    steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
    return F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")


def measured(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and the four counts that the base rules read.

    A null or blank text has no words, lines or symbols. Columns of ``docs``
    with these names are replaced.
    """
    # Each step reads what the one before has computed once.
    body = F.col(text).cast("string")
    steps = docs.withColumn("_words", words(body)).withColumn("_windows", windows_by_content(F.col("_words")))
    steps = steps.withColumn("_places", places_repeated(F.col("_windows")))
    return steps.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count(body, F.lit(SYMBOLS)), F.lit(0)).cast("long"),
            "n_dup_lines": repeated_lines(body),
            "n_repeat_words": words_covered(F.col("_places")),
        }
    ).drop("_words", "_windows", "_places")


def text_sample(docs: DataFrame, *, text: str = "text", rows: int = 500, longest: int = 20_000) -> DataFrame:
    """Up to ``rows`` of the texts with at most ``longest`` characters, in a column named ``text``.

    Only as many splits are read as it takes, and the sample has the same size
    for any number of them.
    """
    body = docs.select(F.col(text).cast("string").alias("text")).where(F.char_length("text") <= longest)
    found = F.array(*[F.lit(r["text"]) for r in body.take(rows)]).cast("array<string>")
    return docs.sparkSession.range(0, 1, 1, 1).select(F.explode(found).alias(text))


def ordered_by_yield(sample: DataFrame, rules: list[Rule], repeats: int = 40) -> list[Rule]:
    """``rules``, those that reject most of the sample per second first.

    Each rule runs alone and goes over the sample ``repeats`` times, so that its
    own cost outweighs that of starting a job, which is measured as well and taken
    off. Without rows the order stays as given.
    """
    sample = sample.persist()
    again = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("_again"))

    def run(fails: Column) -> tuple[float, int]:
        times = []
        for _ in range(2):  # the first run compiles the rule
            began = time.perf_counter()
            failed = again.select(F.count_if(fails)).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), failed

    idle, _ = run(F.col("_again") < 0)
    measures = [run(rule.fails) for rule in rules]
    sample.unpersist()
    # Differences below a tenth of a job's start are noise.
    rates = [failed / max(seconds - idle, idle / 10) for seconds, failed in measures]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -rates[i])]


def first_failure(rules: list[Rule]) -> Column:
    """The name of the first rule that fails, null if none does; later ones don't run."""
    found = F.when(F.coalesce(rules[0].fails, F.lit(False)), rules[0].name)
    for rule in rules[1:]:
        found = found.when(F.coalesce(rule.fails, F.lit(False)), rule.name)
    return found


def junk_rules(text: str = "text") -> list[Rule]:
    """Rules for documents that are hardly prose. They read the counts of ``measured``.

    Thresholds are shares that prose stays well below: one symbol for every
    five words, a third of the lines repeated, words of 20 letters on average.
    """
    n = F.col("n_words")
    letters = F.regexp_count(F.col(text).cast("string"), F.lit(r"\p{L}"))
    return [
        Rule("symbols", 5 * F.col("n_symbols") > n),
        Rule("repeated_lines", 3 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
        Rule("word_length", (F.col("word_chars") > 20 * n) | (F.col("word_chars") < 2 * n)),
        Rule("few_letters", 2 * letters < F.col("word_chars")),
    ]


def judged(
    docs: DataFrame, rules: list[Rule], *, text: str = "text", prepare: Callable[[DataFrame], DataFrame] = measured, sample_rows: int = 500
) -> DataFrame:
    """``docs`` with ``failed_rule``, the rule that rejected the row, or null.

    ``prepare`` adds the columns that the rules read besides the text.
    """
    ordered = ordered_by_yield(prepare(text_sample(docs, text=text, rows=sample_rows)), rules)
    return prepare(spread(docs)).withColumn("failed_rule", first_failure(ordered))


def with_base_verdict(docs: DataFrame) -> DataFrame:
    """The counts of ``measured``, and ``base_failed``: too few words, or more than half of them in repeated windows."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured(docs).withColumn("base_failed", failed)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of each document, whether they fail, and the cascade's verdict."""
    rules = [Rule("base", F.col("base_failed")), *junk_rules()]
    verdict = judged(documents(spark, data_dir).select("doc_id", "text"), rules, prepare=with_base_verdict)
    return verdict.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("failed_rule").isNull().alias("kept"),
    )
