"""Scoring texts with a language model that is a weighted backoff automaton.

The model predicts each token of a text from the two before it.  Tokens are
words and one end per text, which also stands before the next text's first
word.  All n-grams of up to ORDER tokens are counted over the whole training
corpus and none is left out, so the model grows with the corpus.

An n-gram is a state, reached after its tokens.  A token that continues it to a known
n-gram takes that arc; any other takes the failure arc to the state without the oldest
token, at a price.  With c for counts, a token w after a context h has the probability

    p(w | h) = (c(h w) + PRIOR * p(w | h without its oldest token)) / (c(h) + PRIOR)

and (c(w) + 1) / (N + V + 1) without context, where the last 1 is for all unknown words.

The automaton of a large corpus fits in no single task, and none needs it whole:
each slice of texts asks for the counts of its own n-grams, builds the states
and arcs that its texts can reach, and traverses them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cells import buckets
from .steps import prepare_steps
from .words import hash_words, mix, slices

ORDER = 3
PRIOR = 32.0               # weight of the shorter context's prediction, in occurrences
STRETCH = 256              # tokens that one lane of a traversal covers
SLICE = 4 << 20            # bytes of text whose n-grams a task holds at once
END = np.uint64(0)
LEARN, SINGLE = np.uint64(1), np.uint64(2)     # marks in an n-gram's hash: met in a training text, a single token
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Tokens:
    """The tokens of some texts, and the hashes of the n-grams that end at them."""

    text: np.ndarray           # each token's text
    ends: np.ndarray           # whether the token ends its text
    at: list[np.ndarray]       # tokens at which an n-gram ends, for n = 1, 2, ...
    hashes: list[np.ndarray]   # these n-grams' hashes


def tokens_of(column: pa.Array) -> Tokens:
    """Tokens and n-grams of a text column with at least one row."""
    words = hash_words(column)
    size = words.counts() + 1
    token = np.insert(words.hashes, words.first[1:], END)
    text = np.repeat(np.arange(len(size)), size)
    past = np.arange(len(token)) - (np.cumsum(size) - size)[text] + 1      # tokens before it, with the end before the text
    rolled, found = token, Tokens(text, past == size[text], [], [])
    for n in range(ORDER):
        if n:
            rolled = np.append(END, rolled[:-1]) * _STEP + token
        found.at.append(np.flatnonzero(past >= n))
        found.hashes.append(mix(rolled[found.at[n]] + np.uint64(n)) & ~(LEARN | SINGLE) | (np.uint64(0) if n else SINGLE))
    return found


@dataclass
class Grams:
    """The n-grams that end at each token, numbered in the order of their hashes."""

    ids: np.ndarray            # [n - 1, token], -1 where the text is too short
    text: np.ndarray
    ends: np.ndarray


def grams(column: pa.Array) -> Grams:
    """The numbered n-grams of a text column with at least one row."""
    found = tokens_of(column)
    at = np.unique(np.concatenate(found.hashes), return_inverse=True)[1]
    ids = np.full((ORDER, len(found.text)), -1, np.int32)
    for n, part in enumerate(np.split(at, np.cumsum([len(x) for x in found.at])[:-1])):
        ids[n, found.at[n]] = part
    return Grams(ids, found.text, found.ends)


def counted(column: pa.Array, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted hashes, counts) of all n-grams; only texts with ``learn`` count."""
    found = tokens_of(column)
    learn = learn.astype(np.uint64)[found.text]
    keys = np.sort(np.concatenate([h | learn[at] for h, at in zip(found.hashes, found.at)]))
    first = np.flatnonzero(np.diff(keys & ~LEARN, prepend=~np.uint64(0)))
    return keys[first] & ~LEARN, np.add.reduceat(keys & LEARN, first)


def pack(x: np.ndarray) -> bytes:
    """Unsigned integers in as few bytes as the largest needs; all lowest bytes first, so that they compress well."""
    wide = (int(x.max(initial=1)).bit_length() + 7) // 8
    return bytes([wide]) + x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :wide].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    out = np.zeros(((len(data) - 1) // data[0], 8), np.uint8)
    out[:, :data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1).T
    return out.view("<u8").reshape(-1)


@dataclass
class Automaton:
    """The states and arcs that some texts can reach; a state is the index of its n-gram, -1 the empty one."""

    known: np.ndarray          # whether the n-gram has an arc that leads to it
    arc: np.ndarray            # log10 probability on that arc
    fail: np.ndarray           # state that the failure arc leads to
    price: np.ndarray          # log10 weight of the failure arc


def build(found: Grams, count: np.ndarray, tokens: int, distinct: int) -> Automaton:
    """The automaton for texts whose n-grams occur ``count`` times in the training corpus."""
    chance, fail = np.zeros(len(count)), np.full(len(count), -1, np.int32)
    single = found.ids[0]
    chance[single] = (count[single] + 1) / (tokens + distinct + 1)
    for n in range(1, ORDER):
        here = np.flatnonzero(found.ids[n] >= 0)
        gram, shorter = found.ids[n][here], found.ids[n - 1][here]
        context = np.where(here > 0, found.ids[n - 1][here - 1], single[-1])     # before the first text stands an end
        chance[gram] = (count[gram] + PRIOR * chance[shorter]) / (count[context] + PRIOR)
        fail[gram] = shorter
    return Automaton(count > 0, np.log10(chance), fail, np.log10(PRIOR / (count + PRIOR)))


def traverse(found: Grams, model: Automaton) -> np.ndarray:
    """log10 probability of each token, from left to right and many stretches side by side.

    A state holds at most ORDER - 1 tokens, so a stretch starts that many before its own.
    """
    total = found.ids.shape[1]
    lanes = -(-total // STRETCH)
    lead = np.full((ORDER, ORDER - 1), found.ids[0, -1])           # nothing but ends before the first text
    ids = np.concatenate([lead, found.ids, np.repeat(lead[:, :1], lanes * STRETCH - total, axis=1)], axis=1)
    ends = np.concatenate([np.ones(ORDER - 1, bool), found.ends, np.ones(lanes * STRETCH - total, bool)])
    weights = np.zeros((lanes, STRETCH))
    state, length = np.full(lanes, -1), np.zeros(lanes, np.int64)
    start = np.arange(lanes) * STRETCH
    for t in range(ORDER - 1 + STRETCH):
        at, price = start + t, np.zeros(lanes)
        for _ in range(ORDER - 1):
            stuck = (length > 0) & ~model.known[ids[length, at]]
            price += np.where(stuck, model.price[state], 0)
            state, length = np.where(stuck, model.fail[state], state), length - stuck
        gram = ids[length, at]
        if t >= ORDER - 1:
            weights[:, t - ORDER + 1] = price + model.arc[gram]
        length = np.where(model.known[gram], np.where(ends[at], 1, np.minimum(length + 1, ORDER - 1)), 0)
        state = np.where(length > 0, ids[length - 1, at], -1)
    return weights.reshape(-1)[:total]


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices with a number that is the same whenever the same scan runs."""
    k = 0
    for batch in batches:
        for part in slices(batch, limit=SLICE):
            yield (part.column("partition")[0].as_py() << 32) + k, part
            k += 1


def _ask(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Each slice's n-grams and how often its training texts have them, by ranges of hashes.

    Sorted hashes lie close together, so their differences take fewer bytes.
    """
    for k, part in _numbered(batches):
        hashes, n = counted(part.column("text"), part.column("learn").to_numpy(zero_copy_only=False))
        to = ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(to, prepend=-1))
        yield pa.record_batch({"bucket": pa.array(to[cuts]), "slice": pa.array(np.full(len(cuts), k)),
                               "first": pa.array(hashes[cuts].view(np.int64)),
                               "steps": pa.array([pack(np.diff(x)) for x in np.split(hashes, cuts[1:])], pa.binary()),
                               "counts": pa.array([pack(x) for x in np.split(n, cuts[1:])], pa.binary())})


def _answer(group: pa.Table) -> pa.Table:
    """The corpus counts of each slice's n-grams, and the bucket's numbers of tokens and distinct tokens."""
    asked = [np.cumsum(np.append(np.uint64(first % 2 ** 64), unpack(steps)), dtype=np.uint64)
             for first, steps in zip(group.column("first").to_pylist(), group.column("steps").to_pylist())]
    hashes, at = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(at, np.concatenate([unpack(x) for x in group.column("counts").to_pylist()])).astype(np.uint64)
    replies = np.split(total[at], np.cumsum([len(x) for x in asked])[:-1])
    single = total[hashes & SINGLE > 0]
    return pa.table({"slice": pa.array([*group.column("slice").to_pylist(), None], pa.int64()),
                     "bucket": pa.array([*group.column("bucket").to_pylist(), None], pa.int32()),
                     "counts": pa.array([*(zlib.compress(pack(x), 1) for x in replies), None], pa.binary()),
                     "tokens": pa.array([0] * len(replies) + [int(single.sum())], pa.int64()),
                     "distinct": pa.array([0] * len(replies) + [int((single > 0).sum())], pa.int64())})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice as one value."""
    for k, part in _numbered(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema) as out:
            out.write_batch(part)
        yield pa.record_batch({"slice": pa.array([k]), "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _scores(tokens: int, distinct: int) -> Callable[[pa.Table], pa.Table]:
    """Scores one slice's texts with the counts of their n-grams."""
    def score(group: pa.Table) -> pa.Table:
        rows = group.sort_by("bucket")
        part = pa.ipc.open_stream(next(x for x in rows.column("texts").to_pylist() if x is not None)).read_all().combine_chunks()
        count = np.concatenate([unpack(zlib.decompress(x))
                                for x in rows.column("counts").to_pylist() if x is not None]).astype(float)
        found = grams(part.column("text").combine_chunks())
        total = lambda x: np.bincount(found.text, x, len(part))
        single, size = count[found.ids[0]], np.bincount(found.text, minlength=len(part))
        return pa.table({
            "id": part.column("id"), "learn": part.column("learn"), "n_tokens": pa.array(size),
            "n_known": pa.array(total(single > 0).astype(np.int64)),
            "base_score": pa.array(total(np.log10(single + 1)) - size * np.log10(tokens + distinct + 1)),
            "score": pa.array(total(traverse(found, build(found, count, tokens, distinct))))})
    return score


def scored(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, learn, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    The model and all counts come from the rows whose boolean column ``learn``
    is true.  Tokens are words and one end per text; null texts are empty.
    ``n_known`` tokens occur in the training texts; ``base_score`` is an
    add-one unigram model's log10 probability, ``score`` the automaton's.
    ``id_col`` must be an integer column; repeated rows each give a row.
    ``docs`` is read twice and must come in the same order both times, as a
    scan of files does; checkpoint the result of a shuffle first.
    """
    spark = docs.sparkSession
    prepare_steps(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn")).withColumn("partition", F.spark_partition_id())
    asked = docs.mapInArrow(partial(_ask, count=buckets(docs)),
                            "bucket int, slice bigint, first bigint, steps binary, counts binary")
    answers = (asked
               .groupBy("bucket").applyInArrow(_answer, "slice bigint, bucket int, counts binary, tokens bigint, distinct bigint")
               .checkpoint())
    tokens, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    replies = answers.where("slice is not null").select("slice", "bucket", "counts", F.lit(None).cast("binary").alias("texts"))
    texts = docs.mapInArrow(_texts, "slice bigint, texts binary").select(
        "slice", F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("binary").alias("counts"), "texts")
    rows = replies.union(texts).groupBy("slice").applyInArrow(
        _scores(tokens, distinct), "id bigint, learn boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return rows.select(F.col("id").alias(id_col), "learn", "n_tokens", "n_known",
                       F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
