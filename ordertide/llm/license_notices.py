"""Finding licence notices by their rarest words and the places these stand at.

The words of all notices are counted over the whole corpus. Each notice is
indexed under its rarer words, with their places in it. A file is looked up by
the rare licence words it holds: a word's place in the file less its place in a
notice is where that notice would begin, and the notice counts if enough of its
words, weighted by rarity, stand where they should from there. A notice may name
key phrases that have to be there whole.

The index is as large as the list of notices, so it travels with the query, and
files are neither moved nor joined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import documents, lower_ascii, spread
from ordertide.operators.routing import computed_once

# Words are runs of letters, digits and characters beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """Words that show a licence, written with single spaces and in lower case.

    ``least`` is the share of their weight that has to be found; 1 means word for
    word. ``phrases`` have to stand among the words found.
    """

    label: str
    words: str
    phrases: tuple[str, ...] = ()
    least: float = 0.4


# Phrases that are counted and located wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by", least=1),
    Notice("gpl", "general public license", least=1),
    Notice("reserved", "all rights reserved", least=1),
)

# How common licences announce themselves.
NOTICES = (
    Notice("agpl", "licensed under the gnu affero general public license", ("affero general public license",)),
    Notice("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Notice("bsd", "licensed under the bsd license", ("bsd license",)),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        ("redistribution and use", "source and binary forms"),
    ),
    Notice("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Notice("cc-by-nd", "licensed under cc by nd", ("cc by nd",)),
    Notice("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Notice("cc0", "to the extent possible under law the author has waived all copyright", ("waived all copyright",)),
    Notice("epl", "made available under the terms of the eclipse public license", ("eclipse public license",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", ("with or without fee",)),
    Notice("lgpl", "licensed under the gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("permission is hereby granted", "free of charge")),
    Notice("mpl", "subject to the terms of the mozilla public license", ("mozilla public license",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software",)),
)


def word_weights(files: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """How rare each word is among all files (``words`` array): 1,000 times the log of their ratio."""
    # The empty word stands for every file.
    held = F.array_append(F.array_intersect("words", F.lit(list(vocabulary))), F.lit(""))
    counts = dict(files.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    n = counts.get("", 0)
    return {w: 1 + math.floor(1000 * math.log((n + 1) / (counts.get(w, 0) + 1))) for w in vocabulary}


def _index(notices: Sequence[Notice], weights: dict[str, int]) -> tuple[list[str], Column, Column]:
    """The words that files are looked up by, their places in the notices, and the notices."""
    postings, rows = [], []
    for number, notice in enumerate(notices):
        words = notice.words.split(" ")
        # One word finds what has to stand word for word; a changed notice may
        # lack any of its words, so half of them lead to it.
        rarest = sorted(set(words), key=lambda w: (-weights[w], w))
        rarest = rarest[: 1 if notice.least == 1 else (len(rarest) + 1) // 2]
        postings += [(w, number, at) for at, w in enumerate(words) if w in rarest]
        rows.append(
            F.struct(
                F.lit(notice.label).alias("label"),
                F.array(*[F.struct(F.lit(w).alias("word"), F.lit(i).alias("at"), F.lit(weights[w]).alias("weight")) for i, w in enumerate(words)]).alias("words"),
                F.lit(sum(weights[w] for w in words)).alias("weight"),
                F.lit(float(notice.least)).alias("least"),
                F.array(*[F.lit(f" {p} ") for p in notice.phrases]).cast("array<string>").alias("phrases"),
            )
        )
    places = [F.struct(F.lit(w).alias("word"), F.lit(n).alias("notice"), F.lit(at).alias("at")) for w, n, at in postings]
    return sorted({w for w, _, _ in postings}), F.array(*places), F.array(*rows)


def find_notices(files: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """``files`` (with a ``words`` array) and ``found``: every notice in each, as ``label, start, share, notice``.

    ``start`` counts words from 0 and is negative where a file holds only the
    end of a notice. ``share`` is the weight found. The files are read twice.
    """
    vocabulary = sorted({w for notice in notices for w in notice.words.split(" ")})
    keys, postings, rows = _index(notices, word_weights(files, vocabulary))
    words = F.col("words")

    def begins(place: Column) -> Column:
        """Where the notices that hold the word at ``place`` would begin."""
        hits = F.filter(postings, lambda p: p["word"] == place["word"])
        return F.transform(hits, lambda p: F.struct(p["notice"].alias("notice"), (place["at"] - p["at"]).alias("start")))

    def compare(begin: Column) -> Column:
        notice = F.get(rows, begin["notice"])
        agree = F.aggregate(
            notice["words"], F.lit(0), lambda sum_, w: sum_ + F.when(F.get(words, begin["start"] + w["at"]) == w["word"], w["weight"]).otherwise(0)
        )
        first = F.greatest(begin["start"], F.lit(0))
        passage = F.slice(words, first + 1, F.size(notice["words"]) + F.least(begin["start"], F.lit(0)))
        whole = F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" "))
        return F.struct(
            notice["label"].alias("label"),
            begin["start"].alias("start"),
            (agree / notice["weight"]).alias("share"),
            begin["notice"].alias("notice"),
            notice["least"].alias("least"),
            F.forall(notice["phrases"], lambda p: F.contains(whole, p)).alias("phrases"),
        )

    placed = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    candidates = F.array_distinct(F.flatten(F.transform(F.filter(placed, lambda p: F.array_contains("keys", p["word"])), begins)))
    matched = F.filter(F.transform(candidates, compare), lambda m: (m["share"] >= m["least"]) & m["phrases"])
    held = computed_once(files, keys=F.array_intersect(words, F.lit(keys)))
    return computed_once(held, found=F.when(F.size("keys") > 0, matched)).drop("keys")


def _labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def scan_licenses(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Licence phrases and notices in every text, one row per row of ``docs``.

    Columns: ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the
    number of places where one of ``phrases`` stands word for word and the first
    and last of these (null without any); ``base_labels`` of these phrases;
    ``labels`` of the phrases and ``notices`` found; and ``score``, the largest
    share of one that was found, 0 without any. A-Z is read as lower case. A
    null or empty text has no words. Keys may repeat.
    """
    rows = spread(docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text")))
    words = F.regexp_extract_all(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(WORDS), F.lit(0))
    files = computed_once(rows, words=words).drop("text")
    found = find_notices(files, [*phrases, *notices])
    matches = F.coalesce("found", F.array().cast(found.schema["found"].dataType))
    each = computed_once(
        found.select("doc_id", F.size("words").cast("long").alias("n_words"), matches.alias("found")),
        base=F.filter("found", lambda m: m["notice"] < len(phrases)),
    )
    starts = F.transform("base", lambda m: m["start"].cast("long"))
    return each.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(F.col("base")).alias("base_labels"),
        _labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return scan_licenses(documents(spark, data_dir))
