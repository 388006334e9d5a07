"""Exact Jaccard join of documents on their word n-grams, as a metric-space join.

Jaccard distance is a metric, but nearly all texts are at distance 1 from each
other, so documents alone make poor pivots.  The join therefore works on two
levels.

1. Every n-gram is a pivot.  A document belongs to the region of its nearest
   pivot: its rarest n-gram, by one order for all documents.  A document
   within the allowed distance keeps all but a few of these n-grams, which is
   the window: the document is replicated to the regions of its first
   ``n - ceil(t * n) + 1`` n-grams, and any partner meets it in one of them.
   A few n-grams more make the window wide: partners share several of those,
   so members that share too few with all others leave.
2. Inside a region distances are informative, so a document becomes its pivot
   and the exact distance of each member to it is computed.  Members within
   the threshold join its component.  The first pivot is the member with the
   fewest n-grams of its own: edited copies of a text are nearer to that text
   than to each other, so it joins most of them at once and few are left to
   compare with the whole group.  Regions that still hold several
   components are joined again with other pivots, and what then remains is
   compared pair by pair where the triangle inequality allows a link.

Each member carries the parities of its n-grams' counts in 256 classes.  Every
n-gram that two sets don't share flips one of these bits, so sets whose bits
differ too often are no pair, and the join of a region's members drops them.

No region is gathered in one task: members and pivots meet in ordinary joins.
Of regions with the same members, one is joined.
Documents with equal n-gram sets count as one member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cells import PACKED, buckets, pack, shared
from .components import components
from .steps import prepare_steps
from .words import hash_words, shingles, slices

SLOTS = 1 << 20        # size of each table of frequencies
MEETINGS = 8           # regions in which two linked documents meet
OUTLINE = 256          # classes whose sizes bound the difference of two sets
PIVOT_ROUNDS = 2       # pivots per region before the remaining pairs are compared
WITNESSES = 4          # earlier regions by which two members know that they have met


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _frequent(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """(slot, n): words found three times in a slice; from SLOTS on, n-grams with 8 times their share."""
    for batch in batches:
        for part in slices(batch):
            words = hash_words(part.column("text"))
            grams, _ = shingles(words, k)
            for first, hashes, least in ((0, words.hashes, 3), (SLOTS, grams, 8 * (1 + len(grams) / SLOTS))):
                n = np.bincount(_slot(hashes), minlength=SLOTS)
                hot = np.flatnonzero(n >= least)
                yield pa.record_batch({"slot": pa.array(hot + first, pa.int64()), "n": pa.array(n[hot], pa.int64())})


def rarity_order(docs: DataFrame, k: int) -> np.ndarray:
    """The logarithm of each slot's frequency over all documents; 0 for rare words and n-grams.

    Any order of the n-grams gives exact results; this one keeps those that
    many documents share from being pivots.  The table has a fixed size (8 MB).
    """
    found = (docs.select("text").mapInArrow(partial(_frequent, k=k), "slot bigint, n bigint")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    level = np.zeros(2 * SLOTS, np.float32)
    level[found.column("slot").to_numpy()] = np.log2(found.column("n").to_numpy() + 1.0)
    return level


def _sets(column: pa.Array, k: int, level: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's distinct n-grams, rarest first, and a key of the set (0: empty).

    An n-gram that is not frequent itself counts as rare as its words are.
    Keys are even; the last bit is free for :func:`_regions`.
    """
    words = hash_words(column)
    grams, first = shingles(words, k)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    start = np.arange(len(grams)) - first[text] + words.first[text]
    until = np.append(0, np.cumsum(level[_slot(words.hashes)], dtype=np.float64))
    common = until[np.minimum(start + k, words.first[text + 1])] - until[start]
    own = level[SLOTS + _slot(grams)]
    rank = np.where(own > 0, 32 + np.minimum(own, 31), np.minimum(common / k * 1.2, 31)).astype(np.uint64)
    ranked = (rank << np.uint64(58)) | (grams >> np.uint64(6))
    sets = [np.unique(ranked[a:b]) for a, b in zip(first[:-1], first[1:])]
    keys = b"".join(hashlib.blake2b(s.tobytes(), digest_size=8).digest() if len(s) else b"\0" * 8 for s in sets)
    return sets, np.frombuffer(keys, np.int64) & -2


def class_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams of each set fall into each of OUTLINE classes."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return np.bincount(row * OUTLINE + (flat & np.uint64(OUTLINE - 1)).astype(np.int64), minlength=len(sets) * OUTLINE)


def _describe(batches: Iterator[pa.RecordBatch], k: int, level) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            sets, keys = _sets(part.column("text"), k, level.value)
            bits = np.packbits((class_sizes(sets) & 1).astype(np.uint8)).view(np.int64)
            at = np.arange(len(sets) + 1, dtype=np.int32) * (OUTLINE // 64)
            yield pa.record_batch({"id": part.column("id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                                   "member": pa.array(keys, mask=keys == 0),
                                   "parity": pa.ListArray.from_arrays(pa.array(at), pa.array(bits))})


def _regions(batches: Iterator[pa.RecordBatch], k: int, level, num: int, den: int,
             count: int) -> Iterator[pa.RecordBatch]:
    """Each distinct set of a slice in the regions of its wide window; its key is odd in those of its window."""
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            sets, keys = _sets(part.column("text"), k, level.value)
            _, once = np.unique(keys, return_index=True)
            once = [i for i in once if keys[i]]
            narrow = [len(sets[i]) - -(-num * len(sets[i]) // den) + 1 for i in once]
            wide = [sets[i][:n + MEETINGS - 1] for i, n in zip(once, narrow)]
            if once:
                member = np.repeat(keys[once], [len(w) for w in wide])
                member |= np.concatenate([np.arange(len(w)) < n for w, n in zip(wide, narrow)])
                yield from pack(np.concatenate(wide), [member.view(np.uint64)], count)


def _members(batches: Iterator[pa.RecordBatch], k: int, level) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            sets, keys = _sets(part.column("text"), k, level.value)
            at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            grams = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            cuts = np.arange(len(sets) + 1, dtype=np.int32) * OUTLINE
            yield pa.record_batch({"member": pa.array(keys),
                                   "grams": pa.ListArray.from_arrays(pa.array(at), pa.array(grams)),
                                   "outline": pa.ListArray.from_arrays(pa.array(cuts), pa.array(class_sizes(sets).astype(np.int32)))})


def rows_with_ids(df: DataFrame, ids: DataFrame, key: str, small: int = 1_000_000) -> DataFrame:
    """The rows of ``df`` whose key is in ``ids``, a written table of distinct keys.

    Up to ``small`` keys are broadcast (about 60 MB as a hash table), so the
    texts stay where they are; more are joined by a shuffle.
    """
    return df.join(F.broadcast(ids) if ids.count() <= small else ids, key, "left_semi")


def in_company(cells: DataFrame) -> DataFrame:
    """The rows of regions that have several members."""
    several = cells.groupBy("cell").agg((F.min("member") < F.max("member")).alias("several")).where("several")
    return cells.join(several.select("cell"), "cell", "left_semi")


def unlike_regions(cells: DataFrame) -> DataFrame:
    """The rows of one region for each set of members; others with the same members hold the same pairs.

    Near copies of a long text share up to hundreds of such regions.
    """
    held = cells.groupBy("cell").agg(F.count("*").alias("size"), F.bit_xor("member").alias("x"),
                                     F.bit_xor(F.xxhash64("member")).alias("y"))
    return cells.join(held.groupBy("size", "x", "y").agg(F.min("cell").alias("cell")).select("cell"), "cell", "left_semi")


def with_witnesses(cells: DataFrame) -> DataFrame:
    """The rows with a sample of the member's regions before this one, in columns seen0, seen1, ...

    Two members with an equal value have met in an earlier region.  In the
    first region that they share they have none.
    """
    before = Window.partitionBy("member").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    return cells.withColumns({f"seen{i}": F.min(F.xxhash64("cell", F.lit(i))).over(before) for i in range(WITNESSES)})


def linked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 3,
                     num: int = 9, den: int = 10) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when the Jaccard similarity of their k-word shingle
    sets is at least num / den, exactly (sets of 58-bit hashes);
    ``component_id`` is the smallest id that links lead to.  Texts with fewer
    than k words have one shingle, their whole word sequence.  Null, empty and
    blank texts have none and link with nothing.  Repeated rows each give a
    row; a null id gives a row whose component is that of its equals.  Other
    columns are ignored.  ``id_col`` must be an integer column.
    """
    spark = docs.sparkSession
    prepare_steps(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    level = spark.sparkContext.broadcast(rarity_order(docs, k))
    rows = docs.mapInArrow(partial(_describe, k=k, level=level), "id bigint, n bigint, member bigint, parity array<bigint>").checkpoint()
    cells = shared(docs.select("text").mapInArrow(
        partial(_regions, k=k, level=level, num=num, den=den, count=buckets(docs)), PACKED), ["member"])
    size = rows.where("member is not null").groupBy("member").agg(F.min("id").alias("id"), F.first("n").alias("n"),
                                                                     F.first("parity").alias("parity"))
    cells = (cells.distinct().select("cell", F.col("member").bitwiseAND(F.lit(-2)).alias("member"),
                                     (F.col("member") % 2 != 0).alias("narrow"))
             .join(size.select("member", "n"), "member").checkpoint())
    for _ in range(2):
        met = (cells.groupBy("member").agg(F.count("*").alias("cells"), F.first("n").alias("n"))
               .where(F.col("cells") >= F.least(F.lit(MEETINGS), F.ceil(F.col("n") * num / den))))
        alone = F.least(F.col("n"), F.col("n") - F.ceil(F.col("n") * num / den) + MEETINGS) - F.col("cells")
        cells = cells.drop("alone").join(met.select("member", alone.alias("alone")), "member")
        cells = in_company(cells).checkpoint()
    cells = unlike_regions(in_company(cells.where("narrow").drop("narrow")).checkpoint())
    cells = cells.join(size.select("member", "parity"), "member").checkpoint()

    wanted = size.join(cells.select("member").distinct(), "member", "left_semi").select("id").distinct().checkpoint()
    sets = rows_with_ids(docs, wanted, "id").mapInArrow(
        partial(_members, k=k, level=level), "member bigint, grams array<bigint>, outline array<int>").checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        """(a, b, near, distance) of distinct member pairs (a < b) that may be near.

        Two sets differ by at least as much as the sizes of their classes do,
        which rules out most pairs before whole sets are compared.
        """
        def beside(pairs: DataFrame, column: str) -> DataFrame:
            """The pairs with both members' values; only these members' rows are shuffled."""
            pairs = pairs.checkpoint()
            ends = pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct().checkpoint()
            held = rows_with_ids(sets, ends, "member")
            for x in "ab":
                pairs = pairs.join(held.select(F.col("member").alias(x), F.col(column).alias(f"of_{x}")), x)
            return pairs

        pairs = beside(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "outline")
        add = lambda values: F.aggregate(values, F.lit(0), lambda s, x: s + x)
        apart = add(F.zip_with("of_a", "of_b", lambda x, y: F.abs(x - y)))
        pairs = pairs.where(apart * (den + num) <= (add("of_a") + add("of_b")) * (den - num)).select("a", "b")
        both = F.size(F.array_intersect("of_a", "of_b"))
        return (beside(pairs, "grams")
                .select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b") - both).alias("all"))
                .select("a", "b", (F.col("both") * den >= F.col("all") * num).alias("near"),
                        (1 - F.col("both") / F.col("all")).alias("distance")))

    def fits(x: str, y: str) -> Column:
        """Whether two members may be near, by the columns n and parity named with these patterns."""
        n, m = F.col(x.format("n")), F.col(y.format("n"))
        flips = [F.bit_count(F.col(x.format("parity"))[i].bitwiseXOR(F.col(y.format("parity"))[i])) for i in range(OUTLINE // 64)]
        return (n * den >= m * num) & (m * den >= n * num) & (sum(flips) * (den + num) <= (n + m) * (den - num))

    links, open_cells, component = None, cells.withColumn("component", F.col("member")), None
    for turn in range(PIVOT_ROUNDS):
        order = F.xxhash64("member", F.lit(turn)) if turn else F.col("alone")
        pivots = open_cells.groupBy("cell").agg(
            F.min(F.struct(order.alias("order"), "member", "n", "component", "parity")).alias("p"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        met = open_cells.join(pivots, "cell").withColumns({"a": F.col("member"), "b": F.col("p.member")})
        tried = similar(met.where(F.col("component") != F.col("p.component")).where(fits("{}", "p.{}"))
                        .select("a", "b")).checkpoint()
        near = tried.where("near").select("a", "b")
        links = near if links is None else links.unionByName(near)
        component = components(links).checkpoint()
        if turn == 0:          # distances to the first pivot, for the triangle inequality
            known = tried.select("a", "b", "distance")
            met = (met.select("cell", "member", "n", "parity", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .join(known, ["a", "b"], "left")
                   .select("cell", "member", "n", "parity", F.when(F.col("a") == F.col("b"), 0.0)
                           .otherwise(F.col("distance")).alias("distance")))
            open_cells = met
        open_cells = (open_cells.drop("component")
                      .join(component.withColumnRenamed("node", "member"), "member", "left")
                      .withColumn("component", F.coalesce("component", "member")).checkpoint())
    left = open_cells.join(open_cells.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                           .where("low <> high").select("cell"), "cell", "left_semi")
    seen = [f"seen{i}" for i in range(WITNESSES)]
    left = with_witnesses(left).checkpoint()
    x, y = (left.select("cell", *[F.col(c).alias(f"{c}_{s}") for c in ("member", "n", "parity", "distance", "component", *seen)])
            for s in "xy")
    new = ~F.coalesce(reduce(or_, [F.col(f"{c}_x") == F.col(f"{c}_y") for c in seen]), F.lit(False))
    window = F.coalesce(F.abs(F.col("distance_x") - F.col("distance_y")) <= 1 - num / den + 1e-9, F.lit(True))
    rest = (x.join(y, "cell").where("component_x < component_y").where(fits("{}_x", "{}_y") & window & new)
            .select(F.col("member_x").alias("a"), F.col("member_y").alias("b")))
    component = components(links.unionByName(similar(rest).where("near").select("a", "b")))

    grouped = (rows.join(component.withColumnRenamed("node", "member"), "member", "left")
               .withColumn("component", F.coalesce("component", "member")))
    lowest = grouped.where("member is not null").groupBy("component").agg(F.min("id").alias("lowest"))
    return (grouped.join(lowest, "component", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("lowest", "id").alias("component_id")))
