"""A keyed Parquet table with idempotent upserts.

Each merge writes only its own rows, as delta version ``v=<n>``; writing the
same version again replaces it, so a micro-batch replayed after a failure, or
a batch load rerun after a stop, neither loses nor duplicates rows.  Readers
combine, per key, the latest snapshot with every complete delta written after
it.  Every ``compact_every`` merges the combined rows are written once as
snapshot ``s=<n>`` (covering all deltas up to ``n``), which bounds how many
deltas a read has to combine.  A merge therefore costs its own rows, not the
size of the table.

Completeness is Spark's ``_SUCCESS`` marker: a version or snapshot whose
write did not finish is ignored until it is written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """Parquet table keyed by ``keys``.

    ``mode='latest'`` keeps, per key, the row with the greatest ``order``
    columns; ``mode='sum'`` adds the ``values`` columns of all rows of a key.
    """

    def __init__(self, spark: SparkSession, path: str, keys, mode: str = "latest",
                 order=(), values=(), compact_every: int = 16):
        if mode not in ("latest", "sum"):
            raise ValueError(f"unknown mode {mode!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.mode = mode
        self.order = list(order)
        self.values = list(values)
        self.compact_every = compact_every

    # -------------------------------------------------------------- listing
    def _complete(self, prefix: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def versions(self) -> list[int]:
        """Complete delta versions, ascending."""
        return self._complete("v=")

    def _delta(self, v: int) -> str:
        return f"{self.path}/v={v:012d}"

    def _snapshot(self, v: int) -> str:
        return f"{self.path}/s={v:012d}"

    # ---------------------------------------------------------------- reading
    def _combine(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys]
        if self.mode == "sum":
            rest = [c for c in others if c not in self.values]
            aggs = [F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in self.values]
            aggs += [F.max(c).alias(c) for c in rest]
            return rows.groupBy(*self.keys).agg(*aggs).select(*rows.columns)
        payload = self.order + [c for c in others if c not in self.order]
        best = rows.groupBy(*self.keys).agg(F.max(F.struct(*payload)).alias("_best"))
        return best.select(*self.keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*rows.columns)

    def _state(self, upto: int | None = None) -> DataFrame | None:
        snaps = [s for s in self._complete("s=") if upto is None or s <= upto]
        base = snaps[-1] if snaps else -1
        deltas = [v for v in self.versions() if v > base and (upto is None or v <= upto)]
        parts = ([self.spark.read.parquet(self._snapshot(base))] if snaps else []) + \
                [self.spark.read.parquet(self._delta(v)) for v in deltas]
        if not parts:
            return None
        if len(parts) == 1 and snaps:
            return parts[0]
        cols = parts[0].columns
        return self._combine(reduce(DataFrame.unionByName, [p.select(*cols) for p in parts]))

    def read(self) -> DataFrame | None:
        """The current rows, one per key; None when nothing was merged yet."""
        return self._state()

    # ---------------------------------------------------------------- merging
    def merge(self, updates: DataFrame, version: int | None = None) -> int:
        """Upsert ``updates`` as delta ``version`` (default: the next one).

        Re-running the same version replaces that delta, so replays are
        idempotent.  Every ``compact_every`` versions a snapshot is written.
        """
        vs = self.versions()
        if version is None:
            version = (vs[-1] + 1) if vs else 0
        updates.write.mode("overwrite").parquet(self._delta(version))
        snaps = self._complete("s=")
        last = snaps[-1] if snaps else -1
        if version - last >= self.compact_every:
            self._state(version).write.mode("overwrite").parquet(self._snapshot(version))
        return version
