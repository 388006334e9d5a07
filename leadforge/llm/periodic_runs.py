"""Stretches of text that repeat one unit over and over, at every scale.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal), at least ``max(LEAST, 2 * q)`` words long, that no neighbouring
word extends.

Periods are searched by octave, p to 2p - 1.  For each octave a text is cut
into tiles that overlap by four times p, so any two periods in a row lie in
some tile.  A tile is solved alone: equal words q apart come in blocks of a
fixed size, every stretch holds a whole block, and where a block equals the
one q words on, the match is extended from the block's boundaries to both
sides (what a Z-function gives, here by doubling hashes of 1, 2, 4, ... words).
Tiles report intervals by text and period; those of one run overlap by more
than its period and are stitched after a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import hash_spans, mix, slices, text_bytes, word_spans

LEAST = 12                       # words of the shortest run
TILE = 1 << 16                   # words a tile holds beside its overlap
SPREAD = 8 << 20                 # bytes from which a text's tiles go to several tasks
KEY = ["id", "content"]          # a text: its id, and its hash in case that ids repeat

_SAME = np.arange(256, dtype=np.uint8)
_TILES = "id {0}, content bigint, octave int, at bigint, words array<bigint>"
_INTERVALS = "id {0}, content bigint, period bigint, start bigint, until bigint"


def _octave(p: int) -> tuple[int, int]:
    """(shortest run, words of a block) for periods p to 2p - 1."""
    matches = min(max(LEAST, 2 * q) - q for q in {p, *range(p, min(2 * p, LEAST))})
    return max(LEAST, 2 * p), 1 << ((matches + 1) // 2).bit_length() - 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's tiles, one octave after the other."""
    for batch in batches:
        for part in slices(batch):
            raw, offsets = text_bytes(part.column("text"))
            starts, ends, first = word_spans(raw, offsets)
            hashes, n = hash_spans(raw, starts, ends, _SAME).view(np.int64), np.diff(first)
            p = 1
            while len(n) and n.max() >= _octave(p)[0]:
                rows = np.flatnonzero(n >= _octave(p)[0])
                step, overlap = max(TILE, 4 * p), max(LEAST, 4 * p)
                tiles = np.maximum(-(-(n[rows] - overlap) // step), 1)
                row = np.repeat(rows, tiles)
                at = (np.arange(len(row)) - np.repeat(np.cumsum(tiles) - tiles, tiles)) * step
                size = np.minimum(n[row] - at, step + overlap)
                for a, b in _groups(size):
                    cuts = np.concatenate([[0], np.cumsum(size[a:b])])
                    take = np.arange(cuts[-1]) + np.repeat(first[row[a:b]] + at[a:b] - cuts[:-1], size[a:b])
                    keys = part.select(KEY).take(pa.array(row[a:b]))
                    yield pa.record_batch({
                        "id": keys.column("id"), "content": keys.column("content"),
                        "octave": pa.array(np.full(b - a, p, np.int32)), "at": pa.array(at[a:b]),
                        "words": pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(hashes[take]))})
                p *= 2


def _groups(size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of tiles with about two full tiles' words (one tile at least)."""
    until, a = np.cumsum(size), 0
    while a < len(size):
        b = max(a + 1, int(np.searchsorted(until, until[a] - size[a] + 2 * TILE, side="right")))
        yield a, b
        a = b


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The periodic intervals of every tile."""
    for batch in batches:
        octaves = batch.column("octave").to_numpy()
        for p in np.unique(octaves).tolist():
            part = batch.take(pa.array(np.flatnonzero(octaves == p)))
            lists = part.column("words")
            cuts = lists.offsets.to_numpy().astype(np.int64)
            tiles, size = np.arange(len(part)), np.diff(cuts)
            words = lists.values.to_numpy()[cuts[0]:cuts[-1]].view(np.uint64)
            apart = np.repeat(mix(tiles.astype(np.uint64) + np.uint64(1)), size)      # tiles share no words
            start, until, period = intervals(words ^ apart, p)
            of = np.searchsorted(cuts - cuts[0], start, side="right") - 1
            move = part.column("at").to_numpy()[of] - (cuts - cuts[0])[of]
            found = part.select(KEY).take(pa.array(of))
            yield pa.record_batch({"id": found.column("id"), "content": found.column("content"),
                                   "period": pa.array(period), "start": pa.array(start + move),
                                   "until": pa.array(until + move)})


def intervals(words: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of the runs in ``words`` whose smallest period is from p to 2p - 1."""
    least, block = _octave(p)
    n, pad = len(words), 4 * p + block
    tail = mix(np.arange(1, pad + 1, dtype=np.uint64) << np.uint64(32))        # equal to no word
    levels = [np.concatenate([words, tail])]                                   # hashes of 2 ** k words from each place
    while 1 << len(levels) <= max(p, block):
        h, half = levels[-1], 1 << len(levels) - 1
        levels.append(mix(h[:-half] * np.uint64(0x9E3779B97F4A7C15) + h[half:]))
    top = block.bit_length() - 1
    h = levels[top]
    at = np.arange(0, n - block + 1, block)
    ahead = np.lib.stride_tricks.sliding_window_view(h[p:], p)[:len(at) * block:block]
    which, more = np.nonzero(ahead == h[at][:, None])
    key = np.sort((more + p) * (len(at) + 1) + which)
    if not len(key):
        return (np.zeros(0, np.int64),) * 3
    chain = np.flatnonzero(np.diff(key, prepend=-2) != 1)                      # blocks in a row, one period
    period, begin = np.divmod(key[chain], len(at) + 1)
    finish = np.append(key[chain[1:] - 1], key[-1]) % (len(at) + 1)
    begin, finish = begin * block, (finish + 1) * block
    for k in range(top - 1, -1, -1):
        back = np.maximum(begin - (1 << k), 0)
        same = (levels[k][back] == levels[k][back + period]) & (begin >= 1 << k)
        begin = np.where(same, back, begin)
        finish = finish + (levels[k][finish] == levels[k][finish + period]) * (1 << k)
    finish = finish + period
    keep = finish - begin >= np.maximum(LEAST, 2 * period)
    begin, finish, period = begin[keep], finish[keep], period[keep]
    keep = ~_has_smaller_period(levels[p.bit_length() - 1], begin, period, p)
    return begin[keep], finish[keep], period[keep]


def _has_smaller_period(h: np.ndarray, begin: np.ndarray, period: np.ndarray, p: int) -> np.ndarray:
    """Whether an interval's period is a multiple of a smaller one (h: hashes of p words)."""
    found, left, prime = np.zeros(len(begin), bool), period.copy(), 2
    while (left > 1).any():
        divides = left % prime == 0
        if prime * prime > left.max():         # what is left is prime itself, or 1
            divides, factor = left > 1, np.maximum(left, 1)
        else:
            factor = prime
        shift = period // factor
        rest = begin + period - p              # two overlapping blocks of p words cover a period
        found |= divides & (h[begin] == h[begin + shift]) & (h[rest] == h[rest + shift])
        left = np.where(divides, left // factor, left)
        if np.ndim(factor) == 0 and not (left % prime == 0).any():
            prime += 1
    return found


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))


def _found(docs: DataFrame, spread: int) -> DataFrame:
    """(id, content, start, length, period) of all runs; ``docs`` as :func:`_keyed` gives them."""
    kind = docs.schema["id"].dataType.simpleString()
    long = F.octet_length("text") >= spread
    tiles = docs.where(long).mapInArrow(_cut, _TILES.format(kind)).repartition("id", "content", "octave", "at")
    parts = (docs.where(~long).mapInArrow(lambda batches: _solve(_cut(batches)), _INTERVALS.format(kind))
             .unionByName(tiles.mapInArrow(_solve, _INTERVALS.format(kind))))
    order = Window.partitionBy(*KEY, "period").orderBy("start", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("new", F.coalesce(F.col("start") > before - F.col("period"), F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(order)).groupBy(*KEY, "period", "run")
            .agg(F.min("start").alias("start"), (F.max("until") - F.min("start")).alias("length"))
            .select(*KEY, "start", "length", "period"))


def runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spread: int = SPREAD) -> DataFrame:
    """(id, start, length, period) of every run of every text, in words from 0.

    Words are maximal runs of characters other than space and the controls
    9-13, compared as written.  Null, empty and short texts have no runs.
    Rows that repeat in id and text count once; texts that share an id, or
    have none, each give their runs.  Other columns are ignored.  Memory
    follows the longest text: a tile holds at least eight times its octave's
    shortest period.
    """
    return _found(_keyed(docs, id_col, text_col), spread).drop("content").withColumnRenamed("id", id_col)


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their runs after each run's first period."""
    for batch in batches:
        texts = []
        for text, found in zip(batch.column("text"), batch.column("runs")):
            words = (text.as_py() or "").encode().split()       # bytes split at just the six delimiters
            if found.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                for run in found.as_py():
                    change[run["start"] + run["period"]] += 1
                    change[run["start"] + run["length"]] -= 1
                words = compress(words, np.cumsum(change) == 0)
            texts.append(b" ".join(words).decode())
        yield pa.record_batch({c: batch.column(c) for c in batch.schema.names if c != "text"} | {"text": pa.array(texts, pa.string())})


def collapsed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spread: int = SPREAD,
              small: int = 64 << 20) -> DataFrame:
    """(id, text, runs): each row's text with every run cut down to its first period.

    The kept words are joined by one space.  ``runs`` lists (start, period,
    length) by start, then period.  Repeated rows each give a row; null texts
    come out empty, with no runs.  The list of runs is written first: up to
    ``small`` bytes of it go to all tasks, more are joined by a shuffle.
    """
    docs = _keyed(docs, id_col, text_col)
    kind = docs.schema["id"].dataType.simpleString()
    found = (_found(docs, spread).groupBy(*KEY)
             .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")).checkpoint())
    size = found.agg(F.sum(F.size("runs") * 24 + 40)).first()[0] or 0
    right = found.withColumnsRenamed({"id": "_id", "content": "_content"})
    right = F.broadcast(right) if size <= small else right.hint("shuffle_hash")
    rows = docs.join(right, F.col("id").eqNullSafe(F.col("_id")) & F.col("content").eqNullSafe(F.col("_content")), "left")
    return (rows.select("id", "text", "runs")
            .mapInArrow(_drop, f"id {kind}, runs array<struct<start:bigint,period:bigint,length:bigint>>, text string")
            .select(F.col("id").alias(id_col), "text", F.coalesce("runs", F.array()).alias("runs")))
