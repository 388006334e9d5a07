"""Near-duplicate documents by one-permutation hashing, banding and stars.

A document's set is its distinct k-word shingles.  One pass hashes each
shingle once and keeps the smallest hash of each of BINS bins; an empty bin
borrows from a filled one, chosen by an order of its own that all documents
share (optimal densification), so two documents agree in a bin with the
probability of their Jaccard similarity.  Documents that agree in all bins of
a band share a bucket.

Within a bucket only stars of pairs are compared, on the full sets: a centre
with every member that is not yet linked to it.  The first centre is the
member with most company over all buckets.  Centres have met their whole
bucket and leave it, and a bucket whose members are all linked is closed, so n
near copies cost about n comparisons.  Buckets that stay open hold texts that
share much but not enough; they get WIDER times as many centres in each
further round, until every bucket is closed.  No link within a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cells import PACKED, buckets, pack, shared
from .components import components
from .ngram_join import in_company, rows_with_ids
from .steps import prepare_steps
from .words import hash_words, mix, shingles, slices

BINS = 320
BANDS = 40               # at a similarity of 0.85 a pair misses all bands about three times in a million
WIDER = 32               # more centres per bucket in each round
PARITIES = 256           # classes of shingles; every shingle that two sets don't share flips one class's parity
BATCH = 1000             # texts sketched at once

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LENDERS = np.random.default_rng(2).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1).T.copy()   # [try, bin]


def sketches(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of BINS values for each text; text i has the hashes first[i] to first[i + 1] - 1, one at least."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    least = np.full((len(first) - 1) * BINS, _EMPTY)
    np.minimum.at(least, text * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    least = least.reshape(-1, BINS)
    out = least.copy()
    row, column = np.nonzero(least == _EMPTY)
    for lender in _LENDERS:
        if not len(row):
            break
        value = least[row, lender[column]]
        out[row, column] = value
        row, column = row[value == _EMPTY], column[value == _EMPTY]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One row of BANDS bucket keys for each sketch."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(sketch), axis=0)
    for column in range(BINS // BANDS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, column::BINS // BANDS])
    return keys


def _sets(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first, key): each text's distinct shingles, and a key of the set (0: empty)."""
    grams, first = shingles(hash_words(column), k)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    first = np.searchsorted(text, np.arange(len(column) + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)))])
    size = np.diff(first).astype(np.uint64)
    return grams, first, np.where(size > 0, mix(total[first[1:]] - total[first[:-1]] + size) | np.uint64(1), np.uint64(0))


def _describe(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            _, first, key = _sets(part.column("text"), k)
            yield pa.record_batch({"id": part.column("id"), "n": pa.array(np.diff(first)),
                                   "member": pa.array(key.view(np.int64), mask=key == 0)})


def _bucket(batches: Iterator[pa.RecordBatch], k: int, count: int) -> Iterator[pa.RecordBatch]:
    """Bucket entries of a slice's distinct members."""
    for batch in batches:
        for part in slices(batch):
            grams, first, member = _sets(part.column("text"), k)
            _, once = np.unique(member, return_index=True)
            once = once[member[once] != 0]
            for a in range(0, len(once), BATCH):
                rows = once[a:a + BATCH]
                size = first[rows + 1] - first[rows]
                cuts = np.concatenate([[0], np.cumsum(size)])
                some = grams[np.arange(cuts[-1]) + np.repeat(first[rows] - cuts[:-1], size)]
                yield from pack(band_keys(sketches(some, cuts)).ravel(), [np.repeat(member[rows], BANDS)], count)


def _list_sets(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            grams, first, key = _sets(part.column("text"), k)
            text = np.repeat(np.arange(len(part)), np.diff(first))
            classes = np.bincount(text * PARITIES + (grams % np.uint64(PARITIES)).astype(np.int64), minlength=len(part) * PARITIES)
            bits = np.packbits((classes & 1).astype(np.uint8)).view(np.int64)
            yield pa.record_batch({
                "member": pa.array(key.view(np.int64)), "n": pa.array(np.diff(first)),
                "grams": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(grams.view(np.int64))),
                "parity": pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * (PARITIES // 64)), pa.array(bits))})


def _small(table: DataFrame, rows: int = 500_000) -> DataFrame:
    """A checkpointed table, marked for a broadcast if it has at most ``rows`` rows (about 50 MB)."""
    return F.broadcast(table) if table.count() <= rows else table


def _linked(pairs: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs (a, b) whose full sets have a Jaccard similarity of at least num / den."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("member")).checkpoint()
    both = sets.select("member", "grams").join(_small(ends), "member").groupBy("a", "b").agg(
        F.min("grams").alias("x"), F.max("grams").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * (num + den) >= (F.size("x") + F.size("y")) * num).select("a", "b")


def _may_link(num: int, den: int) -> Column:
    """Whether a member and a centre can reach the similarity, by their sizes and parities."""
    n, m = F.col("n"), F.col("centre.n")
    flips = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("centre.parity")[i])) for i in range(PARITIES // 64))
    return (n * den >= m * num) & (m * den >= n * num) & (flips * (den + num) <= (n + m) * (den - num))


def linked_by_stars(cells: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """(node, component) of the members that link with others of their buckets."""
    company = cells.join(cells.groupBy("cell").agg(F.count("*").alias("size")), "cell")
    about = (company.groupBy("member").agg(F.sum("size").alias("degree"))
             .join(sets.select("member", "n", "parity").dropDuplicates(["member"]), "member").checkpoint())
    cells = cells.join(_small(about), "member").withColumn("component", F.col("member")).checkpoint()
    links, component, width = None, None, 1
    while not cells.isEmpty():
        centres = (cells.groupBy("cell", F.pmod(F.xxhash64("member"), F.lit(width)).alias("part"))
                   .agg(F.max(F.struct("degree", "member", "n", "parity", "component")).alias("centre")).drop("part").checkpoint())
        pairs = (cells.join(_small(centres), "cell").where((F.col("component") != F.col("centre.component")) & _may_link(num, den))
                 .select(F.least("member", "centre.member").alias("a"), F.greatest("member", "centre.member").alias("b")).distinct())
        near = _linked(pairs, sets, num, den).checkpoint()
        met = centres.select("cell", F.col("centre.member").alias("member")).checkpoint()
        cells = cells.join(_small(met), ["cell", "member"], "left_anti")
        if not near.isEmpty():
            links = near if links is None else links.unionByName(near)
            component = components(links).checkpoint()
            now = component.select(F.col("node").alias("member"), F.col("component").alias("now")).checkpoint()
            cells = cells.join(_small(now), "member", "left").withColumn("component", F.coalesce("now", "member")).drop("now")
        several = cells.groupBy("cell").agg((F.min("component") < F.max("component")).alias("several")).where("several")
        cells = cells.join(_small(several.select("cell").checkpoint()), "cell", "left_semi").checkpoint()
        width *= WIDER
    return cells.select(F.col("member").alias("node"), "component") if component is None else component


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                    num: int = 4, den: int = 5) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents link when their sets of k-word shingles have a Jaccard
    similarity of at least num / den; ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the document that has it.  Texts with
    fewer than k words have one shingle, their whole word sequence.  Null,
    empty and blank texts have none, link with nothing and are kept.  Repeated
    rows each give a row.  A null id takes the component of its equals; alone,
    its component is null and it is kept.  Other columns are ignored.
    ``id_col`` must be an integer column.
    """
    prepare_steps(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = docs.mapInArrow(partial(_describe, k=k), "id bigint, n bigint, member bigint").checkpoint()
    members = rows.where("member is not null").groupBy("member").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    found = shared(docs.select("text").mapInArrow(partial(_bucket, k=k, count=buckets(docs)), PACKED), ["member"])
    cells = in_company(found.distinct()).checkpoint()
    wanted = members.join(cells.select("member").distinct(), "member", "left_semi").select("id").distinct().checkpoint()
    schema = "member bigint, n bigint, grams array<bigint>, parity array<bigint>"
    sets = (rows_with_ids(docs, wanted, "id").unionByName(docs.where("id is null"))
            .mapInArrow(partial(_list_sets, k=k), schema).checkpoint())

    component = linked_by_stars(cells, sets, num, den)
    grouped = (rows.join(component.withColumnRenamed("node", "member"), "member", "left")
               .withColumn("component", F.coalesce("component", "member")))
    lowest = grouped.where("member is not null").groupBy("component").agg(F.min("id").alias("lowest"))
    return (grouped.join(lowest, "component", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("lowest", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
