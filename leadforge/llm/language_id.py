"""Language identification with a small convolutional network over bytes.

Filters of 2, 3 and 4 bytes slide over fixed-length windows of a text; each
filter's maximum in a window feeds a softmax over the languages.  The network
is trained in numpy on windows of labelled texts and applied to all windows of
every text.  As its input is one-hot, a filter is a table of weights by byte,
and two tables indexed by byte pairs give all filters' sums at a position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .words import LOWER, slices, text_bytes

WINDOW = 256           # bytes
WIDTHS = (2, 3, 4)
FILTERS = 8            # of each width
UNKNOWN = "und"


def windows(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, text): all windows of the texts, padded with zeros, and the text of each."""
    count = (np.diff(offsets) + max(WIDTHS) - 1 + WINDOW - 1) // WINDOW
    out = np.zeros((int(count.sum()), WINDOW), np.uint8)
    flat, at = out.reshape(-1), np.concatenate([[0], np.cumsum(count)]) * WINDOW
    for to, a, b in zip(at.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        flat[to:to + b - a] = LOWER[raw[a:b]]
    return out, np.repeat(np.arange(len(count)), count)


class Network:
    """Filter weights by width, offset and byte, and the output layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.w = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = rng.normal(0, 0.1, (len(self.bias), len(languages))).astype(np.float32)
        self.base = np.zeros(len(languages), np.float32)
        self.compile()

    def compile(self) -> None:
        """Sums of two neighbouring bytes' weights, for all filters at once."""
        pair = lambda x, y: (x[:, None] + y[None]).reshape(65536, FILTERS)
        none = np.zeros((256, FILTERS), np.float32)
        two, three, four = self.w
        self.near = np.hstack([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])])
        self.far = np.hstack([pair(none, none), pair(three[2], none), pair(four[2], four[3])])

    def peaks(self, x: np.ndarray, where: bool = False):
        """Each filter's maximum in each window, and its position if asked for."""
        high, at = [], []
        for part in np.array_split(x, 1 + len(x) // 128):
            if not len(part):
                continue
            wide = np.pad(part, ((0, 0), (0, 1))).astype(np.int32)
            pairs = wide[:, :-1] * 256 + wide[:, 1:]
            sums = self.near[pairs]
            sums[:, :-2] += self.far[pairs[:, 2:]]
            sums = sums[:, :WINDOW - max(WIDTHS) + 1]
            if where:
                at.append(sums.argmax(1))
            high.append(sums.max(1))
        high = np.concatenate(high) if high else np.zeros((0, len(self.bias)), np.float32)
        return (high, np.concatenate(at)) if where else high

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Each window's probability of each language."""
        return softmax(np.maximum(self.peaks(x) + self.bias, 0) @ self.out + self.base)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, rate: float = 0.01, batch: int = 128) -> None:
        """Adam on the cross-entropy; only each filter's peak gets a gradient."""
        rng = np.random.default_rng(11)
        params = [*self.w, self.bias, self.out, self.base]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), 1 + len(x) // batch):
                high, at = self.peaks(x[rows], where=True)
                active = np.maximum(high + self.bias, 0)
                error = softmax(active @ self.out + self.base)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (active > 0)
                grads = []
                for i, width in enumerate(WIDTHS):
                    own = slice(i * FILTERS, (i + 1) * FILTERS)
                    g = np.zeros_like(self.w[i])
                    for j in range(width):
                        seen = np.take_along_axis(x[rows], at[:, own] + j, 1)
                        np.add.at(g[j], (seen, np.arange(FILTERS)[None]), back[:, own])
                    grads.append(g)
                grads += [back.sum(0), active.T @ error, error.sum(0)]
                step += 1
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                self.compile()


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _labelled_windows(batches: Iterator[pa.RecordBatch], per_text: int) -> Iterator[pa.RecordBatch]:
    """Up to ``per_text`` windows from all over each text."""
    rng = np.random.default_rng(3)
    for batch in batches:
        for part in slices(batch):
            x, text = windows(*text_bytes(part.column("text")))
            order = rng.permutation(len(x))
            order = order[np.argsort(text[order], kind="stable")]
            rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
            keep = order[rank < per_text]
            yield pa.record_batch({"lang": part.column("lang").take(pa.array(text[keep])),
                                   "window": pa.array([r.tobytes() for r in x[keep]], pa.binary())})


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 3000,
          per_text: int = 4) -> Network:
    """A network fitted on at most ``per_language`` windows of each language.

    Rows with a null language or text are left out; without any row the
    network knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = (rows.mapInArrow(partial(_labelled_windows, per_text=per_text), "lang string, window binary")
              .withColumn("order", F.xxhash64("window")))
    for parts in (64, 8, 1):                 # the first windows of the parts hold those of the whole language
        rank = F.row_number().over(Window.partitionBy("lang", F.hash("window") % parts).orderBy("order", "window"))
        sample = sample.withColumn("rank", rank).where(F.col("rank") <= per_language)
    sample = sample.select("lang", "window", "rank").orderBy("lang", "rank").toPandas()
    languages = sorted(set(sample["lang"]))
    net = Network(languages)
    if languages:
        x = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
        net.fit(x, np.searchsorted(languages, sample["lang"]))
    return net


def _identify(batches: Iterator[pa.RecordBatch], text_col: str, kept: list[str], net) -> Iterator[pa.RecordBatch]:
    net = net.value
    names = np.array(net.languages, object)
    for batch in batches:
        for part in slices(batch, text_col, limit=2 << 20):
            x, text = windows(*text_bytes(part.column(text_col)))
            share = np.zeros((len(part), len(names)))
            np.add.at(share, text, net.predict(x))
            share /= np.maximum(np.bincount(text, minlength=len(part)), 1)[:, None]
            best = share.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*part.select(kept).columns, pa.array(names[best], pa.string()), pa.array(share.max(1))],
                names=[*kept, "lang_pred", "score"])


def identify(docs: DataFrame, net: Network, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from its text alone.

    The score is the language's mean probability over all windows of the whole
    text.  A null text, one without a letter, and any text if the network
    knows no language, is ``und`` with score 0.  Columns of ``docs`` with
    these two names are replaced.  Without ``keep_text`` the text column goes.
    """
    docs = docs.drop("lang_pred", "score")
    kept = [c for c in docs.columns if keep_text or c != text_col]
    if not net.languages:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(net)
    docs = docs.withColumn("_letters", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    schema = StructType([docs.schema[c] for c in [*kept, "_letters"]]
                        + [StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    found = docs.mapInArrow(partial(_identify, text_col=text_col, kept=[*kept, "_letters"], net=model), schema)
    return found.select(*kept, F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"))
