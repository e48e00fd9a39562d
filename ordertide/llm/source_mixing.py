"""Sampling documents so that sources, languages and topics get target weights.

Iterative proportional fitting scales the token weight of each combination of
categories until the totals of every dimension match their targets. Each
document is then drawn with its combination's probability.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.common import documents, reread, spread, token_counted


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares of a dimension: its token shares to a power below 1, which lifts rare categories."""
    totals = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    whole = totals.agg(F.sum("raised")).first()[0]
    return totals.select(dimension, (F.col("raised") / F.lit(whole)).alias("target"))


def scale_for(weighted: DataFrame, wanted: float, grid: int = 32, passes: int = 4) -> float:
    """The factor on all rates at which ``wanted`` tokens are expected.

    A rate above 1 keeps its cell whole, so the expected tokens are no plain
    multiple of the factor. Each pass evaluates a grid of factors in one
    aggregate and narrows the range to one of its steps.
    """
    low, high = weighted.select(F.lit(wanted), 1 / F.min("rate")).first()
    if high is None or high <= low:
        return low
    for _ in range(passes):
        factors = [low * (high / low) ** (i / (grid - 1)) for i in range(grid)]
        kept = weighted.agg(*[F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("rate") * f)) for f in factors]).first()
        at = next((i for i, tokens in enumerate(kept) if tokens >= wanted), grid - 1)
        low, high = factors[max(at - 1, 0)], factors[at]
        if high <= low:
            break
    return high


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], *, tolerance: float = 1e-3, rounds_per_pass: int = 5, passes: int = 10
) -> DataFrame:
    """Fit ``weight`` of each cell so that every dimension's shares meet its targets.

    ``cells`` has one row per combination of categories, with its ``tokens``.
    ``targets`` maps each dimension to rows of (category, ``target`` share). A
    category without a target gets the weight 0. Stops once no share is off by
    more than ``tolerance``, or after ``passes`` when the targets contradict
    each other; the last dimension's targets then hold exactly.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name, shares in targets.items():
        wanted = shares.select(F.col(name).alias("_category"), F.col("target").alias(f"_target_{name}"))
        # Null is a category like any other.
        fitted = fitted.join(wanted, F.col(name).eqNullSafe(F.col("_category")), "left").drop("_category")
    for _ in range(passes):
        for _ in range(rounds_per_pass):
            for name in targets:
                total = F.sum("weight").over(Window.partitionBy(name))
                scaled = F.col("weight") * F.coalesce(F.col(f"_target_{name}"), F.lit(0.0)) / total
                fitted = fitted.withColumn("weight", F.when(total > 0, scaled).otherwise(0.0))
        fitted = reread(fitted, "raked-weights")
        off = [
            fitted.groupBy(name, f"_target_{name}").agg(F.sum("weight").alias("share"))
            .agg(F.max(F.abs(F.col("share") - F.coalesce(F.col(f"_target_{name}"), F.lit(0.0)))).alias("off"))
            for name in targets
        ]
        worst = reduce(DataFrame.union, off).agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return fitted.drop(*[f"_target_{name}" for name in targets])


def drawn(row: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on ``row`` and ``seed`` alone, so a rerun draws the same."""
    return F.pmod(F.xxhash64(row, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mix(
    docs: DataFrame,
    dimensions: dict[str, Column],
    *,
    key: str = "doc_id",
    text: str = "text",
    power: float = 0.7,
    share: float = 0.75,
    seed: int = 17,
) -> DataFrame:
    """Probability and draw of each document for a corpus with tempered marginals.

    ``dimensions`` names the categories of a document, such as source, language
    and topic; null is a category of its own. The drawn corpus is expected to
    hold ``share`` of all tokens. No document is drawn twice: combinations too
    scarce for their weight are kept whole, and the others share the rest in
    proportion. Texts without words weigh nothing and are kept. Returns one row per row of ``docs``: ``doc_id``,
    the dimensions, ``tokens``, ``probability`` and ``sampled``.
    """
    names = list(dimensions)
    sized = spread(docs).select(
        F.col(key).alias("doc_id"), *[c.alias(n) for n, c in dimensions.items()], token_counted(F.col(text)).alias("tokens")
    )
    sized = reread(sized, "document-sizes")
    cells = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    weighted = rake(cells, {n: tempered(cells, n, power) for n in names})
    weighted = weighted.withColumn("rate", F.col("weight") / F.col("tokens"))
    wanted = share * (weighted.agg(F.sum("tokens")).first()[0] or 0)
    factor = scale_for(weighted, wanted) if wanted else 0.0
    chances = weighted.select(
        *[F.col(n).alias(f"_{n}") for n in names], F.least(F.lit(1.0), F.col("rate") * factor).alias("probability")
    )
    same = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names])
    placed = sized.join(chances, same, "left").withColumn("probability", F.coalesce("probability", F.lit(1.0)))
    return placed.select("doc_id", *names, "tokens", "probability", (drawn(F.col("doc_id"), seed) < F.col("probability")).alias("sampled"))


def form(text: Column) -> Column:
    """A coarse topic by the form of a text: table, list or prose."""
    return (
        F.when(F.coalesce(F.regexp_count(text, F.lit(r"\|")), F.lit(0)) * 20 > F.char_length(text), "table")
        .when(F.size(F.split(text, "\n")) * 60 > F.char_length(text), "lines")
        .otherwise("prose")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability of each document by source, language and form."""
    return mix(documents(spark, data_dir), {"source": F.col("source"), "lang": F.col("lang"), "topic": form(F.col("text"))})
