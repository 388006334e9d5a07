"""Finding benchmark items in documents, with edits, by exact pieces.

An item that occurs with at most e edits, split into e + 1 pieces, has at
least one piece without an edit.  So all documents are scanned for exact
pieces only, and Myers' bit-parallel edit distance checks the places found.

The pieces are the leaves of a tree: a part with budget k is two parts whose
budgets add up to k - 1, so one of them keeps within its own.  A piece found is
checked against its parent, that one's parent, and so on; most chance hits
fail on the first, short check.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LOWER, SPACE, slices, text_bytes

FOLD = np.where(SPACE, 32, LOWER).astype(np.uint8)   # a-z for A-Z, one kind of space
GRAM = 8                                             # bytes by which a piece is looked up; shorter ones by all of theirs
SHORTEST = 5                                         # bytes of an item
BLOCK = 20_000                                       # items searched for in one pass


def edit_search(pattern: bytes, text: bytes) -> tuple[int, int]:
    """(distance, end): the least edit distance of ``pattern`` to any part of ``text``."""
    ones, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    equal: dict[int, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        equal[c] |= 1 << i
    plus, minus, score = ones, 0, len(pattern)
    best, end = score, 0
    for j, c in enumerate(text, 1):
        eq = equal.get(c, 0)
        vertical = eq | minus
        across = (((eq & plus) + plus) ^ plus) | eq
        up, down = minus | (ones & ~(across | plus)), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & ones, down << 1 & ones
        plus, minus = down | (ones & ~(vertical | up)), up & vertical
        if score < best:
            best, end = score, j
    return best, end


def parts(a: int, b: int, budget: int, above: tuple = ()) -> Iterator[tuple[int, int, tuple]]:
    """(start, end, enclosing parts from the smallest up) of each piece of the part a to b."""
    if not budget:
        yield a, b, above
        return
    left = (budget - 1) // 2
    cut = a + (b - a) * (left + 1) // (budget + 1)
    above = ((a, b, budget), *above)
    yield from parts(a, cut, left, above)
    yield from parts(cut, b, budget - 1 - left, above)


class Pieces:
    """The pieces of a block of items, found by their first 8 bytes, or by all if they have fewer."""

    def __init__(self, items: list[tuple[int, bytes]], error_rate: float):
        self.items, self.budget = items, []
        self.by_gram: dict[int, dict[int, list[tuple[int, int, bytes, tuple]]]] = defaultdict(lambda: defaultdict(list))
        for k, (_, text) in enumerate(items):
            budget = min(int(len(text) * error_rate + 1e-9), len(text) - 1)
            self.budget.append(budget)
            for a, b, above in parts(0, len(text), budget):
                size = min(GRAM, b - a)
                self.by_gram[size][int.from_bytes(text[a:a + size], "little")].append((k, a, text[a:b], above[:-1]))
        self.by_gram = {size: dict(found) for size, found in self.by_gram.items()}
        self.seen = {size: np.zeros(1 << 20, bool) for size in self.by_gram}
        for size, found in self.by_gram.items():
            self.seen[size][self._slot(np.array(list(found), np.uint64))] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def hits(self, raw: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(position, item, where the item would begin) of each piece whose surroundings fit too."""
        text = raw.tobytes()
        every = np.ndarray(len(raw), "<u8", text + bytes(GRAM), strides=(1,))
        for size, pieces in self.by_gram.items():
            grams = every if size == GRAM else every & np.uint64((1 << 8 * size) - 1)
            at = np.flatnonzero(self.seen[size][self._slot(grams)])
            for p, gram in zip(at.tolist(), grams[at].tolist()):
                for k, offset, piece, above in pieces.get(gram, ()):
                    if text.startswith(piece, p) and all(
                            edit_search(self.items[k][1][a:b], text[max(0, p - offset + a - n):p - offset + b + n])[0] <= n
                            for a, b, n in above):
                        yield p, k, p - offset


def _search(batches: Iterator[pa.RecordBatch], pieces) -> Iterator[pa.RecordBatch]:
    p = pieces.value
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            raw, offsets = text_bytes(part.column("text"))
            raw = np.ascontiguousarray(FOLD[raw])
            places = defaultdict(list)
            for at, k, begin in p.hits(raw):
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                places[row, k].append(begin)
            rows = []
            for (row, k), begins in places.items():
                text, budget = p.items[k][1], p.budget[k]
                begins.sort()
                groups = np.split(begins, np.flatnonzero(np.diff(begins) > 2 * budget + 1) + 1)
                for g in groups:
                    a = max(int(offsets[row]), int(g[0]) - budget)
                    b = min(int(offsets[row + 1]), int(g[-1]) + len(text) + budget)
                    distance, end = edit_search(text, raw[a:b].tobytes())
                    if distance <= budget:
                        end += a - int(offsets[row])
                        rows.append((row, p.items[k][0], max(0, end - len(text)), end, distance))
            row, item, start, end, distance = zip(*rows) if rows else ([],) * 5
            yield pa.record_batch({"id": part.column("id").take(pa.array(row, pa.int64())),
                                   **{n: pa.array(v, pa.int64()) for n, v in (
                                       ("item_id", item), ("start", start), ("end", end), ("distance", distance))}})


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", error_rate: float = 0.1) -> DataFrame:
    """(id, item_id, start, end, distance): where documents hold benchmark items.

    An item is found if some part of the text is within ``error_rate`` times
    its length in edits (UTF-8 bytes; A-Z count as a-z and all white space as
    a blank).  ``start`` and ``end`` are byte positions, the start to within
    the edits.  Items too short for an edit must occur exactly; those under 5
    bytes are too short to tell anything and, like null ones, match nothing.
    So do null and empty texts.  Repeated rows of
    either table each give their rows.  The benchmark is searched for in
    blocks of 20,000 items, each one pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    items = (benchmark.select(F.col(item_col).cast("bigint"), F.col(item_text_col))
             .where(F.octet_length(item_text_col) >= SHORTEST))
    fold = lambda t: FOLD[np.frombuffer(t.encode(), np.uint8)].tobytes()
    schema = "id bigint, item_id bigint, start bigint, end bigint, distance bigint"
    found, block = [], []

    def search() -> None:
        pieces = spark.sparkContext.broadcast(Pieces(block, error_rate))
        found.append(texts.mapInArrow(partial(_search, pieces=pieces), schema))

    for item, text in items.toLocalIterator():
        block.append((item, fold(text)))
        if len(block) == BLOCK:
            search()
            block = []
    if block or not found:
        search()
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows with a null id stay."""
    hits = contaminated(docs, benchmark, id_col, **options).select(id_col).distinct().checkpoint()
    small = hits.count() <= 4_000_000
    return docs.join(F.broadcast(hits) if small else hits, id_col, "left_anti")
