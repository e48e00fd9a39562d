"""Language codes, suffix trees, quality rules, mixing and the pipeline."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordertide.llm import language_codes, near_dedup, quality_cascade, source_mixing, suffix_tree
from ordertide.llm.common import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_base_counts_match_plain_python(spark, sf_tiny, odd_documents):
    for docs in (documents(spark, sf_tiny), odd_documents, odd_documents.union(odd_documents)):
        for row in quality_cascade.measured(docs.withColumn("N_words", F.lit("x"))).collect():
            got = (row["n_words"], row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
            assert got == base_counts(row.text), repr(row.text)[:80]


def test_verdict_does_not_depend_on_the_order_of_rules(spark, odd_documents):
    docs = quality_cascade.measured(odd_documents)
    rules = quality_cascade.junk_rules()
    one = {r.doc_id for r in docs.where(quality_cascade.first_failure(rules).isNull()).collect()}
    two = {r.doc_id for r in docs.where(quality_cascade.first_failure(rules[::-1]).isNull()).collect()}
    assert one == two
    assert quality_cascade.judged(docs.limit(0), rules).count() == 0


def test_costly_rules_see_only_what_others_leave(spark):
    # Made-up texts; the costly rule fails the job if it sees one that another rule rejects.
    docs = spark.createDataFrame([(i, "junk" if i % 2 else f"text {i} " * 50) for i in range(40)], "doc_id long, text string")
    short = quality_cascade.Rule("short", F.char_length("text") < 10)
    slow = F.length(F.regexp_replace("text", "[aeiou]|[0-9]+$", "")) < 0
    sample = quality_cascade.text_sample(docs.repartition(20), rows=15)
    assert sample.count() == 15 and quality_cascade.text_sample(docs.limit(0)).count() == 0
    ordered = quality_cascade.ordered_by_yield(sample, [quality_cascade.Rule("costly", slow), short])
    assert [r.name for r in ordered] == ["short", "costly"]
    guarded = quality_cascade.Rule("costly", F.when(F.col("text") == "junk", F.raise_error(F.lit("seen"))).otherwise(slow))
    verdict = docs.select("doc_id", quality_cascade.first_failure([ordered[0], guarded]).alias("rule"))
    assert {r.doc_id for r in verdict.where("rule is null").collect()} == set(range(0, 40, 2))


def test_prose_is_kept_and_junk_is_not(spark):
    # Made-up texts.
    prose = "The harbour was quiet that morning and only two boats went out to sea. " * 1
    junk = "%%% *** ### $$$ &&& buy <<< now >>> " * 20
    docs = spark.createDataFrame([(1, prose), (2, junk)], "doc_id long, text string")
    kept = quality_cascade.judged(quality_cascade.measured(docs), quality_cascade.junk_rules()).where("failed_rule is null")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_languages_of_held_out_documents(spark, sf_small):
    found = language_codes.document_languages(spark, sf_small).join(documents(spark, sf_small), "doc_id")
    held = found.where("held_out").select((F.col("lang") == F.col("lang_pred")).alias("right")).collect()
    assert len(held) > 200
    assert sum(r.right for r in held) / len(held) > 0.97


def test_languages_of_odd_documents(spark, sf_tiny, odd_documents):
    for docs in (documents(spark, sf_tiny), odd_documents, odd_documents.limit(0)):
        model = language_codes.train(docs)
        rows = language_codes.identify(odd_documents.withColumnRenamed("source", "Score"), model).collect()
        assert len(rows) == odd_documents.count()
        for row in rows:
            unknown = not model.languages or not any(c.isalpha() for c in row.text or "")
            assert (row.lang_pred == "und") == unknown
            assert 0 <= row["score"] <= 1


def test_scores_match_plain_counts_and_beat_them_on_held_out_text(spark, sf_small):
    docs = {r.doc_id: (r.text or "").encode().lower().split() + [b"\n"] for r in documents(spark, sf_small).collect()}
    rows = suffix_tree.document_scores(spark, sf_small).collect()
    assert len(rows) == len(docs)
    counts = Counter(t for r in rows if not r.held_out for t in docs[r.doc_id])
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        tokens = docs[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_of_odd_documents(odd_documents):
    for learn in (F.lit(True), F.lit(False), F.col("doc_id") % 2 == 0):
        rows = suffix_tree.score_texts(odd_documents.union(odd_documents.limit(2)), learn, block_bytes=2000).collect()
        assert len(rows) == odd_documents.count() + 2
        assert all(r.score < 0 and math.isfinite(r.score) and r.base_score <= 0 for r in rows)
    assert suffix_tree.score_texts(odd_documents.limit(0), F.lit(True)).count() == 0


def test_near_copies_match_all_pairs(spark, sf_tiny, odd_documents):
    for docs in (documents(spark, sf_tiny), odd_documents):
        sets = {r.doc_id: set(near_dedup.shingles(r.text).tolist()) for r in docs.collect()}
        group = {i: i for i in sets}

        def top(i):
            while group[i] != i:
                i = group[i]
            return i

        ids = sorted(sets)
        for k, a in enumerate(ids):
            for b in ids[k + 1 :]:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    x, y = sorted((top(a), top(b)))
                    group[y] = x
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_copies(docs).collect()}
        assert got == {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}
    assert near_dedup.near_copies(odd_documents.limit(0)).count() == 0


def test_like_documents_of_different_components_meet(spark):
    # Made-up texts: all share a passage, and each has a near copy.
    passage = " ".join(f"shared{i}" for i in range(100))
    texts = {i: " ".join([passage, *(f"own{i % 20}x{k}" for k in range(30 - i // 20))]) for i in range(40)}
    sets = {i: set(near_dedup.shingles(t).tolist()) for i, t in texts.items()}
    group = {i: 0 if i % 3 else i for i in texts}
    pairs = [(a, b) for a in texts for b in texts if a < b and group[a] != group[b]]
    alike = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    grouped = spark.createDataFrame([(i, c, 1 if i == c else 26) for i, c in group.items()], "doc_id long, component long, grown long")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert alike and alike <= {tuple(r) for r in near_dedup.crossing_pairs(docs, grouped, 75).collect()}


def plain_shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_a_crowded_bucket_is_settled_exactly(spark, monkeypatch):
    # Made-up texts: chains of edited copies around one passage, so that most links don't touch a centre.
    monkeypatch.setattr(near_dedup, "PAIRS_AT_ONCE", 3)
    words = [f"w{i}" for i in range(120)]
    texts = {}
    for family in range(4):
        for step in range(15):
            own = [f"f{family}s{k}" for k in range(4 * step, 4 * step + 30)]
            texts[100 * family + step] = " ".join([*words, *own]).upper() if step % 2 else " ".join([*words, *own])
    texts |= {900: "", 901: None, 902: "two words", 903: "TWO  words"}
    sets = {i: plain_shingles(t) for i, t in texts.items()}
    lowest = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and lowest[a] < lowest[b]:
                    lowest[b], changed = lowest[a], True
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(docs, small=2, stars_at_once=1).collect()}
    assert got == {i: (len(s), lowest[i]) for i, s in sets.items()}


def test_rows_repeated_whole_leave_one(spark):
    # Made-up texts, one without an id.
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "a b c d e f g"), (None, "a b c d e f g"), (1, "other words under the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_near_copies(spark, docs, "").collect()
    assert sorted(r.text for r in left) == sorted({t for _, t in rows})


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60)], "a long, b long")
    got = {tuple(r) for r in near_dedup.components(links).collect()}
    assert got >= {(i, 1) for i in range(2, 41)} | {(60, 50)}


def test_raking_meets_every_target(spark):
    cells = spark.createDataFrame(
        [("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", "y", 20), (None, "x", 10)], "source string, lang string, tokens long"
    )
    targets = {n: source_mixing.tempered(cells, n, 0.5) for n in ("source", "lang")}
    fitted = source_mixing.rake(cells, targets)
    for name, target in targets.items():
        got = {r[0]: r[1] for r in fitted.groupBy(name).agg(F.sum("weight")).collect()}
        assert got == pytest.approx({r[0]: r[1] for r in target.collect()}, abs=2e-3)


def test_mixing_draws_the_wanted_share_and_repeats_itself(spark, sf_small, odd_documents):
    rows = source_mixing.mixed_sources(spark, sf_small).collect()
    assert len(rows) == documents(spark, sf_small).count()
    assert sum(r.tokens * r.probability for r in rows) == pytest.approx(0.75 * sum(r.tokens for r in rows), rel=0.02)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mixing.mixed_sources(spark, sf_small).collect()))
    parts = {"source": F.col("source"), "lang": F.col("lang")}
    assert source_mixing.mix(odd_documents, parts).count() == odd_documents.count()
    assert source_mixing.mix(odd_documents.limit(0), parts).count() == 0


def test_pipeline_stages_take_what_the_one_before_returns(spark, odd_documents, sf_tiny):
    for docs in (odd_documents, odd_documents.limit(0), documents(spark, sf_tiny)):
        for name, stage in corpus_pipeline.STAGES:
            columns, before = docs.columns, docs.count()
            docs = stage(spark, docs, sf_tiny).persist()
            assert docs.count() <= before
            if stage is not corpus_pipeline.STAGES[-1][1]:
                assert docs.columns == columns, name
    assert docs.count() > 100
    assert docs.where("not decodes").count() == 0
