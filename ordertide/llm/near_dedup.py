"""Near-duplicate documents by one-permutation MinHash and star-shaped candidates.

A document is the set of its five-word shingles. One hash of each shingle puts
it into one of 128 bins, the smallest in each bin is kept, and empty bins borrow
from others by a fixed random order (optimal densification). Four bins make a
band, and documents that agree on a band share a bucket.

In a bucket, all members are compared with one centre only: a star, not all
pairs. The centre is the member that shares most buckets with others, which in
a group of edited copies is the one closest to the original. Links are confirmed
on the full sets of shingles. What a star can miss, two members that are alike
but not like the centre, is looked for in buckets that still hold several
components: small ones are compared in pairs, and large ones get stars around
further centres as long as these link many documents. What is left in the large
ones is settled by a join on shingles: sets that are alike share one of their
rarest, so every two documents of different components that can be alike meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import documents, reread, spread, words_of

WORDS = 5
BINS = 128
ROWS = 4
BANDS = BINS // ROWS

# A shingle that very many documents share is counted and looked up in so many parts.
SLICES = 64
# Pairs of one document that one task compares.
PAIRS_AT_ONCE = 4096

_draw = np.random.default_rng(20)
_ODD = _draw.integers(0, 1 << 63, WORDS + ROWS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# For each bin, the others in the order in which it borrows from them.
_LENDERS = np.stack([_draw.permutation(np.delete(np.arange(BINS), i)) for i in range(BINS)])
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(57)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return (x ^ (x >> np.uint64(29))) * _ODD[-1]


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of the distinct shingles; fewer than five words are one shingle."""
    words = words_of(text)
    if len(words) <= WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    total = np.zeros(n, np.uint64)
    for i in range(WORDS):
        total += hashed[i : i + n] * _ODD[i]
    return np.unique(_mixed(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, borrowed where a bin is empty. Needs one hash at least."""
    at = np.searchsorted(hashes, _EDGES)
    lowest = hashes[np.minimum(at, len(hashes) - 1)]
    filled = (at < len(hashes)) & (lowest >> np.uint64(57) == np.arange(BINS, dtype=np.uint64))
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _LENDERS[empty]
        lowest[empty] = lowest[order[np.arange(len(empty)), filled[order].argmax(1)]]
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    total = (lowest.reshape(BANDS, ROWS) * _ODD[WORDS : WORDS + ROWS]).sum(1, dtype=np.uint64)
    return _mixed(total + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Size, digest, band keys and one byte of each bin's hash for every (doc_id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                hashes = shingles(text)
                if len(hashes):
                    lowest = signature(hashes)
                    digest = xxhash.xxh3_128_digest(hashes.tobytes())
                    rows.append((len(hashes), digest, band_keys(lowest), (lowest >> np.uint64(20)).astype(np.uint8).tobytes()))
                else:
                    rows.append((0, None, None, None))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n", "digest", "bands", "bins"])

    return spread(docs).mapInArrow(sketch, "doc_id long, n long, digest binary, bands array<long>, bins binary")


def _alike(batches: Iterator[pa.RecordBatch], least_equal: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose bins agree about as often as those of similar sets do."""
    for batch in batches:
        if batch.num_rows:
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BINS) for i in (2, 3))
            keep = pa.array((one == two).sum(1) >= least_equal)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])


def confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets share ``percent`` of their union or more."""
    sides = [classes.select(F.col("doc_id").alias(s), F.col("n").alias(f"n_{s}"), F.col("bins").alias(f"bins_{s}")) for s in "ab"]
    sized = pairs.distinct().join(sides[0], "a").join(sides[1], "b")
    sized = sized.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    # Five standard deviations below the expected number of equal bins.
    share = percent / 100
    least_equal = int(BINS * share - 5.2 * (BINS * share * (1 - share)) ** 0.5)
    near = sized.select("a", "b", "bins_a", "bins_b").mapInArrow(lambda x: _alike(x, least_equal), "a long, b long")
    return compared(reread(near, "near-pairs"), texts, percent)


def with_text(pairs: DataFrame, texts: DataFrame, side: str, other: str, counted: DataFrame | None = None) -> DataFrame:
    """``pairs`` with the text of one ``side``.

    A document in very many pairs, such as the centre of a large star, is sent to
    several tasks, each with a part of them. ``counted`` are the pairs to count, if
    these carry texts already.
    """
    parts = (F.count("*") / PAIRS_AT_ONCE).cast("long")
    # One row at most for every PAIRS_AT_ONCE pairs.
    crowded = reread((pairs if counted is None else counted).groupBy(side).agg(parts.alias("more")).where("more > 0"), "crowded-centres")
    more = F.coalesce("more", F.lit(0))
    split = pairs.join(crowded, side, "left").withColumn("part", F.pmod(F.xxhash64(other), more + 1)).drop("more")
    copies = texts.toDF(side, f"text_{side}").join(crowded, side, "left")
    copies = copies.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), more))).drop("more")
    return split.join(copies, [side, "part"]).drop("part")


def compared(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Like ``confirmed``, for pairs that occur once, without a look at their bins."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3)]):
                if a != last:
                    last, left = a, shingles(text_a)
                right = shingles(text_b)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            mask = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(mask), batch.column(1).filter(mask)], names=["a", "b"])

    with_texts = with_text(with_text(pairs, texts, "b", "a"), texts, "a", "b", counted=pairs)
    return reread(with_texts.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "near-links")


def rarest_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n, shingle, place): the rarest of the ``n`` shingles of every (doc_id, text).

    Of two sets that share ``percent`` of their union, each has one of the
    shared shingles among these. Those that only one document has are left out,
    but keep their place in its order, which is the first.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text).view(np.int64) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, sets)])
            lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists.cast(pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    sets = reread(texts.mapInArrow(listed, "doc_id long, shingles array<long>"), "shingle-lists")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("part")
    each = sets.select("doc_id", F.size("shingles").cast("long").alias("n"), part, F.explode("shingles").alias("shingle"))
    counted = each.groupBy("shingle", "part").agg(F.count("*").alias("often"))
    counted = counted.groupBy("shingle").agg(F.sum("often").alias("often"), F.collect_list("part").alias("parts")).where("often > 1")
    shared = each.join(counted.select("shingle", "often", F.explode("parts").alias("part")), ["shingle", "part"])
    ordered = shared.groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("found"))
    alone = F.col("n") - F.size("found")
    first = F.expr(f"{100 - percent} * n div 100 + 1") - alone
    rarest = F.slice("found", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))
    placed = ordered.select("doc_id", "n", alone.alias("alone"), F.posexplode(rarest).alias("at", "s"))
    return placed.select("doc_id", "n", F.col("s.shingle").alias("shingle"), (F.col("alone") + F.col("at")).alias("place"))


def crossing_pairs(texts: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that may share ``percent`` of their union.

    ``grouped`` is (doc_id, component, grown) for every (doc_id, text).
    """
    rarest = reread(rarest_shingles(texts, percent).join(grouped, "doc_id"), "rarest-shingles")
    largest = F.max(F.struct("grown", "component"))["component"]
    shared = rarest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), largest.alias("largest"))
    held = reread(rarest.join(shared.where("low < high"), "shingle").drop("low", "high", "grown"), "shared-shingles")
    # The members of a shingle's largest component are looked for, they don't look for others.
    sides = [held.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n", "place", "component", "largest")]) for s in "ab"]
    # What two sets can share begins at the first shingle that they share.
    enough = (100 + percent) * F.least(F.expr("n_a - place_a"), F.expr("n_b - place_b")) >= percent * F.expr("n_a + n_b")
    once = F.expr("component_a <> component_b and (component_b = largest_b or doc_id_a < doc_id_b)")
    pairs = sides[0].where("component_a <> largest_a").join(sides[1], "shingle").where(once & enough)
    return pairs.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component): the smallest id that each linked id can reach.

    Large and small stars in turn move every link towards the smallest
    neighbour until nothing changes. ``links`` is (a, b).
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = reread(small.union(lowest).distinct(), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("doc_id", "component")
        state = now


def near_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 75, small: int = 16, stars_at_once: int = 6) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest key reachable) and ``kept`` (it is that
    document). Words are lower-cased in A-Z. Documents without words are linked
    with nothing. Keys have to be unique and not null. Where the first star of
    a bucket leaves several components, up to ``small`` members are compared in
    pairs, and more of them with ``stars_at_once`` further centres at a time.
    When these link few documents, all pairs of different components that can
    still be alike are compared.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sets = reread(sketches(texts), "shingle-sketches")
    # Equal sets are one class, so thousands of copies are one member of a bucket.
    first = sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    classes = reread(sets.join(first.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"), "shingle-classes")

    members = classes.select("doc_id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = reread(members.join(crowded, "bucket"), "near-buckets")
    crowding = buckets.groupBy("doc_id").agg(F.sum("size").alias("crowd"))
    held = reread(texts.join(crowding, "doc_id", "left_semi"), "near-texts")

    centre = F.max(F.struct("crowd", (-F.col("doc_id")).alias("id")))
    centres = buckets.join(crowding, "doc_id").groupBy("bucket").agg((-centre["id"]).alias("a"))
    stars = buckets.select("bucket", F.col("doc_id").alias("b")).join(centres, "bucket").where("a <> b")
    links = confirmed(stars.select("a", "b"), classes, held, percent)
    grouped, turn = components(links), 0

    def unsettled() -> DataFrame:
        """The members of buckets with several components."""
        grown = grouped.groupBy("component").agg((F.count("*") + 1).alias("grown"))
        labelled = buckets.join(grouped, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        labelled = labelled.join(grown, "component", "left").withColumn("grown", F.coalesce("grown", F.lit(1)))
        further = [
            F.min(
                F.struct(
                    F.xxhash64("doc_id", F.lit(turn * stars_at_once + i)).alias("draw"),
                    F.col("doc_id").alias("a"),
                    F.col("component").alias("of_a"),
                    F.col("grown").alias("grown_a"),
                )
            )
            for i in range(stars_at_once)
        ]
        doubtful = labelled.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.array_distinct(F.array(*further)).alias("centres")
        )
        return reread(labelled.join(doubtful.where("low < high"), "bucket").drop("low", "high"), "open-buckets")

    while True:
        left = unsettled()
        others = left.select("bucket", F.col("doc_id").alias("b"), F.col("component").alias("of_b"), "grown", "size", "centres")
        # The smaller component looks for the larger one, not the reverse.
        larger = F.expr("filter(centres, c -> c.of_a <> of_b and grown <= c.grown_a)")
        pairs = others.where(F.col("size") > small).select("b", F.explode(larger["a"]).alias("a")).select("a", "b")
        if turn == 0:
            few = left.where(F.col("size") <= small).select("bucket", F.col("doc_id").alias("a"), F.col("component").alias("of_a"))
            crossing = few.join(others, "bucket").where("a < b and of_a <> of_b")
            pairs = pairs.union(crossing.select("a", "b"))
        more = confirmed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), classes, held, percent)
        found = more.count()
        if found:
            links, turn = links.union(more), turn + 1
            grouped = components(links)
        # Stars only leave less to the join below, which finds all that they miss.
        if 100 * found <= left.select("doc_id").distinct().count():
            break
    rest = unsettled().where(F.col("size") > small).select("doc_id", "component", "grown").distinct()
    crossing = crossing_pairs(held.join(rest, "doc_id", "left_semi"), rest, percent)
    more = compared(reread(crossing, "crossing-pairs"), held, percent)
    if not more.isEmpty():
        grouped = components(links.union(more))

    of_class = first.join(grouped.toDF("class_id", "component"), "class_id", "left")
    joined = sets.join(of_class, "digest", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which of each group stays."""
    return near_copies(documents(spark, data_dir))
