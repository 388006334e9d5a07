"""Cutting a corpus into shards of nearly equal bytes, by sampled splitters.

Records are ordered by a hash of their text, so equal texts stand together.  A
size-weighted sample of the keys gives quantile boundaries of many small
ranges; a text whose copies overfill a range gets a range of its own, which is
subdivided by id.  The ranges' true sizes then decide which shard each goes
to, largest first.  Copies of a text share a shard unless they alone exceed a
shard's fair size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import ensure_checkpoint_dir

DRAWS = 64             # expected sample draws per range


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> dict:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return {"_id": F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)), "_key": F.xxhash64(text),
            "_size": (F.octet_length(text) + 1).cast("bigint")}


@dataclass
class Ranges:
    """Key boundaries, and for overfull keys id boundaries; later each range's shard."""

    keys: np.ndarray                                  # range i ends with keys[i]
    ids: dict[int, np.ndarray] = field(default_factory=dict)
    first: np.ndarray = None                          # number of each range's first part
    shard: np.ndarray = None                          # of each part

    def parts(self, key: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The part that each record belongs to."""
        at = np.searchsorted(self.keys, key)
        part = self.first[at]
        for i, cuts in self.ids.items():
            own = at == i
            part[own] += np.searchsorted(cuts, ids[own])
        return part

    def tagged(self, df: DataFrame) -> DataFrame:
        """``df`` (with _key and _id) with the part of each row."""
        held = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("int")
        def part(keys: pd.Series, ids: pd.Series) -> pd.Series:
            return pd.Series(held.value.parts(keys.to_numpy(), ids.to_numpy()).astype(np.int32))

        return df.withColumn("_part", part("_key", "_id"))


def sampled_ranges(rows: DataFrame, ranges: int) -> Ranges:
    """Ranges of about equal bytes, from about ``ranges * DRAWS`` weighted draws."""
    total = rows.agg(F.sum("_size")).first()[0] or 1
    chance = (F.xxhash64("_id", "_key", F.lit("draw")).bitwiseAND(F.lit((1 << 52) - 1))) / float(1 << 52)
    draws = F.floor(F.col("_size") * (ranges * DRAWS / total) + chance).cast("bigint")
    sample = (rows.select("_key", "_id", draws.alias("draws")).where("draws > 0")
              .toPandas().sort_values(["_key", "_id"]))
    by_key = sample.groupby("_key")["draws"].sum()
    hot = by_key[by_key >= DRAWS].index.to_numpy(np.int64)
    marks = by_key.cumsum().to_numpy() // DRAWS
    ends = by_key.index.to_numpy(np.int64)[np.flatnonzero(np.diff(marks, prepend=0))]
    keys = np.unique(np.concatenate([ends, hot, hot[hot > np.iinfo(np.int64).min] - 1]))
    out = Ranges(keys)
    for key in hot:
        own = sample[sample["_key"] == key]
        marks = own["draws"].cumsum().to_numpy() // DRAWS
        out.ids[int(np.searchsorted(keys, key))] = np.unique(own["_id"].to_numpy()[np.flatnonzero(np.diff(marks, prepend=0))])
    sizes = np.ones(len(keys) + 1, np.int64)
    for i, cuts in out.ids.items():
        sizes[i] = len(cuts) + 1
    out.first = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    return out


def deal(parts: list[tuple[int, int]], ranges: Ranges, shards: int) -> np.ndarray:
    """The shard of each part, from (part, bytes): largest first to the emptiest shard."""
    size = np.zeros(int(ranges.first[-1]) + len(ranges.ids.get(len(ranges.first) - 1, ())) + 1, np.int64)
    for part, n in parts:
        size[part] = n
    fair, bundles = size.sum() / shards, []
    for i, a in enumerate(ranges.first):
        own = np.arange(a, a + len(ranges.ids.get(i, ())) + 1)
        bundles += [own] if size[own].sum() <= fair else [own[j:j + 1] for j in range(len(own))]
    load, shard = np.zeros(shards, np.int64), np.zeros(len(size), np.int64)
    for own in sorted(bundles, key=lambda b: -size[b].sum()):
        to = int(load.argmin())
        shard[own], load[to] = to, load[to] + size[own].sum()
    return shard


def assigned(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
             ranges_per_shard: int = 64) -> tuple[DataFrame, Ranges]:
    """Each row's place, and the ranges to place full rows by (:func:`write_shards`).

    Columns: id, size (UTF-8 bytes of the text + 1; null texts count as
    empty), text_crc32, shard (0 to shards - 1) and slot (0, 1, ... without
    gaps in each shard).  Repeated rows each get a slot.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col), *[c.alias(n) for n, c in _keyed(docs, id_col, text_col).items()],
                       F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32")).checkpoint()
    ranges = sampled_ranges(rows, shards * ranges_per_shard)
    rows = ranges.tagged(rows)
    parts = rows.groupBy("_part").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).collect()
    ranges.shard = deal([(p["_part"], p["size"]) for p in parts], ranges, shards)
    used, places = [0] * shards, []
    for p in sorted(parts):
        to = int(ranges.shard[p["_part"]])
        places.append((p["_part"], to, used[to]))
        used[to] += p["n"]
    place = docs.sparkSession.createDataFrame(places, "_part int, shard int, _from bigint")
    order = Window.partitionBy("_part").orderBy("_key", "_id")
    return (rows.withColumn("_row", F.row_number().over(order)).join(F.broadcast(place), "_part")
            .select(id_col, F.col("_size").alias("size"), "text_crc32", "shard",
                    (F.col("_from") + F.col("_row") - 1).alias("slot"))), ranges


def write_shards(docs: DataFrame, ranges: Ranges, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all rows and columns as one Parquet folder per shard, ``shard=<n>``."""
    held = docs.sparkSession.sparkContext.broadcast(ranges.shard)

    @F.pandas_udf("int")
    def shard(part: pd.Series) -> pd.Series:
        return pd.Series(held.value[part.to_numpy()].astype(np.int32))

    rows = ranges.tagged(docs.withColumns(_keyed(docs, id_col, text_col)))
    (rows.withColumn("shard", shard("_part")).drop("_id", "_key", "_size", "_part")
     .write.partitionBy("shard").parquet(path))
