"""Resampling documents towards a target corpus by hashed n-gram features.

A text's features are its runs of 1 to ORDER consecutive words, joined by one
space, and a feature's bucket is its CRC-32 modulo BUCKETS.  Buckets that the
target holds more often than the documents do raise a text's weight.

Words are found by an Aho-Corasick automaton over the distinct words of a
slice of texts.  Each is stored between two delimiters, so it matches whole
words only, and carries its CRC and its length.  The CRC of two neighbours
joined by a space follows from these payloads alone, so no longer feature is
ever written out or hashed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import ensure_checkpoint_dir, with_position
from .words import LOWER, slices, text_bytes

BUCKETS = 10_000
ORDER = 3
LONG_WORD = 200          # characters; longer words enter the automaton under a short name

_FOLD = LOWER.copy()     # ASCII other than letters and digits delimits words
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32
_LONG = re.compile(f"[^ ]{{{LONG_WORD},}}")


def _shift_tables(powers: int = 32) -> np.ndarray:
    """[k, j, v]: the CRC register v << 8 * j after 2 ** k zero bytes."""
    ones = 0xFFFFFFFF
    tables = np.empty((powers, 4, 256), np.uint32)
    tables[0] = [[zlib.crc32(b"\0", (v << 8 * j) ^ ones) ^ ones for v in range(256)] for j in range(4)]
    for k in range(1, powers):
        tables[k] = _shifted(tables[k - 1], tables[k - 1])
    return tables


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24])


_SHIFT = _shift_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of "a b", from those of a and b and the length of b."""
    crc = _shifted(left, _SHIFT[0]) ^ _SPACE
    for k in range(int(right_bytes.max(initial=0)).bit_length()):
        at = np.flatnonzero((right_bytes >> k) & 1)
        crc[at] = _shifted(crc[at], _SHIFT[k])
    return crc ^ right


def word_payloads(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and length in bytes of every word, in order, and the number of words of each text."""
    raw, offsets = text_bytes(column)
    folded = _FOLD[raw].tobytes()
    texts = [f" {folded[a:b].decode()} " for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    names: dict[str, str] = {}
    texts = [_LONG.sub(lambda m: names.setdefault(m[0], f"\x01{len(names)}"), t) for t in texts]
    payload = {name: word.encode() for word, name in names.items()}
    automaton = ahocorasick.Automaton()
    for word in set().union(*(t.split(" ") for t in texts)) - {""}:
        data = payload.get(word) or word.encode()
        automaton.add_word(f" {word} ", zlib.crc32(data) << 31 | len(data))
    if not len(automaton):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    automaton.make_automaton()
    found = [np.array([p for _, p in automaton.iter(t)], np.int64) for t in texts]
    flat = np.concatenate(found)
    return (flat >> 31).astype(np.uint32), flat & 0x7FFFFFFF, np.array([len(f) for f in found], np.int64)


def feature_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buckets, text of each feature, words of each text)."""
    crc, size, n_words = word_payloads(column)
    text = np.repeat(np.arange(len(n_words)), n_words)
    buckets, of, run = [crc % BUCKETS], [text], crc
    for n in range(1, min(ORDER, len(crc))):
        run = joined_crc(run[:-1], crc[n:], size[n:])
        inside = text[n:] == text[:-n]
        buckets.append(run[inside] % BUCKETS)
        of.append(text[n:][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(of), n_words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch):
            total += np.bincount(feature_buckets(part.column("text"))[0], minlength=BUCKETS)
    yield pa.record_batch({"bucket": pa.array(np.arange(BUCKETS)), "n": pa.array(total)})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (column text) fall into each bucket."""
    found = (texts.select("text").mapInArrow(_count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents, both smoothed by one."""
    s, t = documents.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            buckets, text, n_words = feature_buckets(part.column("text"))
            weight = np.zeros(len(part), np.int64)
            np.add.at(weight, text, gains[buckets])
            yield pa.record_batch({
                "id": part.column("id"), "n_words": pa.array(n_words), "weight": pa.array(weight),
                "n_features": pa.array(np.bincount(text, minlength=len(part)))})


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              target_text_col: str = "text", percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) for every row of ``docs``.

    ``weight`` sums the gains of the text's features; ``score`` adds Gumbel
    noise that only the seed and the id decide, so the best scores are a draw
    without replacement in proportion to exp(weight / 1000).  Of the texts
    with at least ``least_words`` words, ``percent`` in a hundred are drawn
    and ranked from 1, ties going to the smaller id; all others have a null
    rank.

    Null and empty texts have no features and weigh 0.  Repeated rows each
    give a row.  A null id takes the noise of an empty id and comes first
    among ties.  An empty target or an empty ``docs`` works like any other.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target.select(F.col(target_text_col).alias("text"))))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_words bigint, weight bigint, n_features bigint"
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    rows = (docs.mapInArrow(partial(_weigh, gains=gains), schema)
            .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).checkpoint())
    enough = rows.where(F.col("n_words") >= least_words)
    drawn = enough.count() * percent // 100
    ranked = with_position(enough, [F.col("score").desc(), F.col("id").asc()], "rank").withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = rows.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", "rank")
