"""Removing passages that repeat across documents, by MinHash of paragraphs.

A paragraph is a run of 26 words (22 shingles of 5 words) around the shingle
with the smallest hash of its surroundings, so equal passages are cut into
equal paragraphs wherever they stand in a text.  Any run of 50 words or more
that two documents share holds a whole common paragraph in every band; further
bands raise the recall of edited copies (a pair of similarity s collides in
one of b bands with probability 1 - (1 - s) ** b at least).

Colliding paragraphs with equal words are copies.  Others are similar by the
exact Jaccard similarity of their shingles, each counted as often as it
occurs.  As all have 22, a pair of similarity 0.8 shares 20 of them, so it is
found by equal hashes of 20 shingles, and no two contents are ever compared.
Components of the similar contents are the clusters; a cluster's passage stays
in the document with the smallest id and is removed from all others, with the
words around it for as long as they agree with that document's.  Common words
further than REACH from a paragraph are in another common paragraph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cells import PACKED, buckets, pack, shared
from .components import components
from .steps import prepare_steps
from .words import _STEP, hash_words, mix, shingles, slices, text_bytes, word_spans

SHINGLE = 5
HALF = 11                                  # shingles before and after the smallest
PARAGRAPH = 2 * HALF + SHINGLE - 1         # words
REACH = 2 * HALF                           # words
EDGE = 8 * REACH + 48                      # bytes of a place with the words around it
LIGHT = 32 << 20                           # bytes that may be broadcast


def _smallest(values: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Positions that are the minimum, the last on ties, of a window of 2 * HALF values inside one text."""
    width = 2 * HALF
    if len(values) < width:
        return np.zeros(0, np.int64)
    low, reach = values, 1
    while reach * 2 <= width:
        low, reach = np.minimum(low[:len(low) - reach], low[reach:]), reach * 2
    rest = width - reach
    low = np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
    moved = values[width - 1:] == low            # the value that enters is the smallest, or equals it
    moved[1:] |= (low[1:] != low[:-1]) | ~inside[:len(low) - 1]
    moved[0] = True
    at = np.flatnonzero(inside[:len(low)] & moved) + width - 1
    found = [a - values[a[:, None] - np.arange(width)].argmin(1) for a in np.array_split(at, 1 + len(at) // 50_000)]
    return np.unique(np.concatenate(found))


def paragraphs(column: pa.Array, bands: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each band (key, row, first word, content): all paragraphs of the texts."""
    grams, first = shingles(hash_words(column), SHINGLE)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    left = np.arange(len(grams)) - first[row]
    right = first[row + 1] - np.arange(len(grams))
    total = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams + _STEP), out=total[1:])
    for band in range(bands):
        values = mix(grams ^ np.uint64(0x51ED27 * (band + 1)))
        at = _smallest(values, right >= 2 * HALF)
        at = at[(left[at] >= HALF) & (right[at] >= HALF)]
        start = at - HALF
        content = mix(total[at + HALF] - total[start] + grams[start] * _STEP)
        yield mix(values[at] + np.uint64(band)), row[at], left[start], content


def _entries(batches: Iterator[pa.RecordBatch], bands: int, count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            ids = part.column("id").to_numpy(zero_copy_only=False)
            key, row, start, content = (np.concatenate(x) for x in zip(*paragraphs(part.column("text"), bands)))
            yield from pack(key, [ids[row].astype(np.int64).view(np.uint64), start, content], count)


def _repetitive(words: np.ndarray) -> np.ndarray:
    """Rows that repeat four words in a row, or two at a distance of one or two words."""
    grams = np.zeros((len(words), PARAGRAPH - 3), np.uint64)
    for j in range(4):
        grams = grams * _STEP + words[:, j:PARAGRAPH - 3 + j]
    grams.sort(axis=1)
    found = (grams[:, 1:] == grams[:, :-1]).any(1)
    for apart in (1, 2):
        same = words[:, apart:] == words[:, :-apart]
        found |= (same[:, 1:] & same[:, :-1]).any(1)
    return found


def common_parts(words: np.ndarray, grams: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, hashes): paragraphs around one shingle are similar if and only if they have a hash in common.

    Each hash stands for the shingles without as many as a similar paragraph
    may lack.  If these are two at most, only the outer ones can differ, save
    in paragraphs that repeat words.
    """
    size = 2 * HALF
    lacking = int(size * (1 - similarity) / (1 + similarity) + 1e-9)
    every = np.array(list(combinations(range(size), lacking)), np.int64).reshape(-1, lacking)
    outer = np.array([[*range(k), *range(size - lacking + k, size)] for k in range(lacking + 1)], np.int64)
    some = _repetitive(words) if lacking <= 2 else np.ones(len(words), bool)
    values = mix(grams + _STEP)
    for rows, without in ((np.flatnonzero(~some), outer), (np.flatnonzero(some), every)):
        for part in np.array_split(rows, 1 + len(rows) * len(without) // (1 << 20)):
            held = np.repeat((values[part].sum(1) + mix(values[part][:, HALF]))[:, None], len(without), 1)
            for column in without.T:
                held -= values[part][:, column]
            yield part, held


def _parts(batches: Iterator[pa.RecordBatch], bands: int, similarity: float, count: int) -> Iterator[pa.RecordBatch]:
    """Packed hashes by which the paragraphs listed in ``contents`` meet similar ones."""
    for batch in batches:
        for part in slices(batch, limit=1 << 20):
            words = hash_words(part.column("text"))
            grams, first = shingles(words, SHINGLE)
            _, row, start, content = (np.concatenate(x) for x in zip(*paragraphs(part.column("text"), bands)))
            content, once = np.unique(content, return_index=True)
            asked = np.isin(content, part.column("contents").flatten().to_numpy().view(np.uint64))
            content, row, start = content[asked], row[once[asked]], start[once[asked]]
            wide = words.hashes[(words.first[row] + start)[:, None] + np.arange(PARAGRAPH)]
            for rows, held in common_parts(wide, grams[(first[row] + start)[:, None] + np.arange(2 * HALF)], similarity):
                held = np.sort(held, axis=1)
                new = np.ones(held.shape, bool)
                new[:, 1:] = held[:, 1:] != held[:, :-1]
                yield from pack(held[new], [np.repeat(content[rows], new.sum(1))], count)


def _clustered(docs: DataFrame, bands: int = 2, similarity: float = 0.8) -> DataFrame:
    """(id, start, component, original_id) of the paragraphs that several documents have."""
    prepare_steps(docs.sparkSession)
    found = shared(docs.mapInArrow(partial(_entries, bands=bands, count=buckets(docs)), PACKED),
                   ["id", "start", "content"]).checkpoint()

    contents = (found.groupBy("cell", "content").agg(F.min("id").alias("id"), F.max("id").alias("last"))
                .checkpoint())                                                          # copies count once from here
    several = contents.groupBy("cell").agg((F.min("content") < F.max("content")).alias("several")).where("several")
    asked = (contents.join(several, "cell", "left_semi").groupBy("content").agg(F.min("id").alias("id"))
             .groupBy("id").agg(F.collect_list("content").alias("contents")).checkpoint())
    parts = shared(_beside(docs, asked, "id", 64 + 8 * F.size("contents")).where("contents is not null").select("text", "contents")
                   .mapInArrow(partial(_parts, bands=bands, similarity=similarity, count=buckets(docs)), PACKED),
                   ["content"]).checkpoint()
    lowest = parts.groupBy("cell").agg(F.min("content").alias("b"), F.max("content").alias("top")).where("b <> top")
    links = parts.join(lowest, "cell").where("content <> b").select(F.col("content").alias("a"), "b")
    cluster = components(links)

    holders = (contents.groupBy("content").agg(F.min("id").alias("id"), F.max("last").alias("last"))
               .join(cluster.withColumnRenamed("node", "content"), "content", "left")
               .withColumn("component", F.coalesce("component", "content")).checkpoint())
    originals = (holders.groupBy("component").agg(F.min("id").alias("original_id"), F.max("last").alias("last"))
                 .where("original_id <> last").drop("last"))
    return (found.select("id", "start", "content")
            .join(holders.select("content", "component").join(originals, "component"), "content")
            .select("id", "start", "component", "original_id").distinct())


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, start, original_id): paragraphs whose passage another document has too.

    ``start`` is the paragraph's first word (from 0); ``original_id`` is the
    document that keeps the passage, its own id included.  Repetition inside
    one document doesn't count.  Rows with a null id or without text have no
    paragraphs.  ``id_col`` must be an integer column.  Options are ``bands``
    (2) and the least ``similarity`` (0.8) of copies.
    """
    return (_clustered(_texts(docs, id_col, text_col), **options)
            .select(F.col("id").alias(id_col), "start", "original_id").distinct())


def _around(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The REACH words before and after each paragraph, nearest first, as 32-bit hashes; 0 outside low to high."""
    step = np.arange(REACH)
    short = np.append((hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))
    before, after = start[:, None] - 1 - step, start[:, None] + PARAGRAPH + step
    return short[np.where(before >= low[:, None], before, -1)], short[np.where(after < high[:, None], after, -1)]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(component, before, after) for the places of each text."""
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            words, places = hash_words(part.column("text")), part.column("places")
            row = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy())
            start, component = places.flatten().flatten()
            around = _around(words.hashes, words.first[row], words.first[row + 1], words.first[row] + start.to_numpy())
            yield pa.record_batch({"component": component} | {
                name: pa.array([x.tobytes() for x in side], pa.binary()) for name, side in zip(("before", "after"), around)})


def _beside(docs: DataFrame, marks: DataFrame, on, size: Column) -> DataFrame:
    """All of ``docs`` with their marks, each of about ``size`` bytes.

    Up to LIGHT bytes are broadcast, so the texts stay where they are; more
    would fill the driver, so they are joined by a shuffle.
    """
    total = marks.agg(F.sum(size)).first()[0] or 0
    return docs.join(F.broadcast(marks) if total <= LIGHT else marks.hint("merge"), on, "left")


def _removals(docs: DataFrame, **options) -> DataFrame:
    """(_repeat_id, _repeat_starts, _repeat_edges): what to cut from each document.

    Edges are the paragraphs from which the cut may reach further than the
    others do, with the words around the first and the last place that the
    passage has in the document that keeps it.
    """
    spots = _clustered(docs, **options).withColumn("start", F.col("start").cast("int")).checkpoint()
    near = Window.partitionBy("id").orderBy("start")
    opens = F.coalesce(F.col("start") > F.lag("start").over(near) + PARAGRAPH, F.lit(True))
    ends = F.coalesce(F.lead("start").over(near) > F.col("start") + PARAGRAPH, F.lit(True))
    gone = (spots.where("id <> original_id").withColumns({"opens": opens, "ends": ends})
            .withColumn("first", F.max(F.when(F.col("opens"), F.col("start"))).over(near))
            .withColumn("last", F.min(F.when(F.col("ends"), F.col("start"))).over(near.rowsBetween(0, Window.unboundedFollowing)))
            .select("id", "start", "component", (F.col("start") - F.col("first") < REACH).alias("left"),
                    (F.col("last") - F.col("start") < REACH).alias("right")).checkpoint())
    edges = gone.where(F.col("left") | F.col("right"))
    places = (spots.where("id = original_id").join(edges.select("component").distinct(), "component", "left_semi")
              .groupBy("component", "id").agg(F.array_distinct(F.array(F.min("start"), F.max("start"))).alias("start"))
              .select("id", "component", F.explode("start").alias("start"))
              .groupBy("id").agg(F.collect_list(F.struct("start", "component")).alias("places")).checkpoint())
    around = (_beside(docs, places, "id", 64 + 40 * F.size("places")).where("places is not null").select("text", "places")
              .mapInArrow(_surroundings, "component bigint, before binary, after binary").distinct().checkpoint())
    edges = (edges.join(F.broadcast(around) if around.count() * EDGE <= LIGHT else around, "component")
             .select("id", "start", F.struct("start", F.when(F.col("left"), F.col("before")).alias("before"),
                                             F.when(F.col("right"), F.col("after")).alias("after")).alias("edge")))
    return (gone.select("id", "start", F.lit(None).alias("edge")).unionByName(edges).groupBy(F.col("id").alias("_repeat_id"))
            .agg(F.collect_set("start").alias("_repeat_starts"), F.collect_set("edge").alias("_repeat_edges")).checkpoint())


def _agreeing(own: np.ndarray, other: list[bytes | None]) -> np.ndarray:
    """How many of the nearest words agree with those of the document that keeps the passage."""
    kept = np.frombuffer(b"".join(x or bytes(4 * REACH) for x in other), np.uint32).reshape(-1, REACH)
    return np.logical_and.accumulate((own == kept) & (own > 0), axis=1).sum(1)


def _cut(texts: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """Texts without the paragraphs that begin at the words in ``_repeat_starts`` and what agrees around them."""
    for batch in texts:
        out = batch.column(text_col).to_pylist()
        for i, starts in enumerate(batch.column("_repeat_starts")):
            if not starts.is_valid:
                continue
            column = batch.column(text_col).slice(i, 1)
            raw, offsets = text_bytes(column)
            begins, _, _ = word_spans(raw, offsets)
            edges = batch.column("_repeat_edges")[i].as_py()
            at = np.array([e["start"] for e in edges], np.int64)
            before, after = _around(hash_words(column).hashes, np.zeros(len(at), np.int64), np.full(len(at), len(begins)), at)
            gone = np.zeros(len(raw) + 1, np.int64)
            first = starts.values.to_numpy()
            after = np.concatenate([first, at + _agreeing(after, [e["after"] for e in edges])]) + PARAGRAPH
            first = np.concatenate([first, at - _agreeing(before, [e["before"] for e in edges])])
            np.add.at(gone, begins[first], 1)
            np.add.at(gone, np.where(after < len(begins), begins[np.minimum(after, len(begins) - 1)], len(raw)), -1)
            out[i] = raw[np.cumsum(gone[:-1]) == 0].tobytes().decode()
        k = batch.schema.get_field_index(text_col)
        yield batch.set_column(k, batch.schema.field(k), pa.array(out, batch.schema.field(k).type)).drop_columns(
                ["_repeat_starts", "_repeat_edges"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """All rows and columns of ``docs``, each repeated passage kept in one document only.

    Takes the options of :func:`repeated_paragraphs`.  Rows keep their place
    even when their whole text goes (it is then empty); null texts stay null.
    """
    marks = _removals(_texts(docs, id_col, text_col), **options)
    size = 64 + 8 * F.size("_repeat_starts") + EDGE * F.size("_repeat_edges")
    joined = _beside(docs, marks, F.col(id_col).cast("bigint") == F.col("_repeat_id"), size).drop("_repeat_id")
    return joined.mapInArrow(partial(_cut, text_col=text_col), docs.schema)
