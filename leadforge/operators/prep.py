"""Training-data preparation and evaluation metrics.

Population statistics (means, deviations, percentiles, class counts) are
one-row aggregates whose values are folded into the plan as literals; the
per-row work is then a narrow map.  AUC comes from an exact ROC curve over a
distributed sort, not from a single-partition window.
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranking import with_position

CREDIT_FEATURES = ["revolving_util", "age", "late_30_59", "debt_ratio", "monthly_income",
                   "open_lines", "late_90", "real_estate_loans", "late_60_89", "dependents"]


def _missing(c: Column, dtype: str) -> Column:
    return (c.isNull() | F.isnan(c)) if dtype in ("double", "float") else c.isNull()


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    """Rows with none of ``cols`` NULL (or NaN for floating columns)."""
    types = dict(df.dtypes)
    cond = None
    for c in cols:
        m = _missing(F.col(c), types[c])
        cond = m if cond is None else (cond | m)
    return df.filter(~cond)


def fill_missing(df: DataFrame, cols, value: float = 0.0) -> DataFrame:
    """NULL and NaN in ``cols`` become ``value``; columns become DOUBLE."""
    return df.withColumns({
        c: F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), F.lit(value))
        .otherwise(F.col(c).cast("double"))
        for c in cols})


def impute_missing(df: DataFrame, cols, strategy: str = "median") -> DataFrame:
    """NULL / NaN replaced by the column median (exact, interpolated) or mean."""
    clean = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols}
    stats_src = df.select(*[v.alias(c) for c, v in clean.items()])
    if strategy == "median":
        aggs = []
    elif strategy == "mean":
        aggs = [F.avg(c).alias(c) for c in cols]
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "median":
        med = exact_percentiles(stats_src, cols, [0.5])
        fill = {c: med[c][0] for c in cols}
    else:
        row = stats_src.agg(*aggs).first()
        fill = {c: row[c] for c in cols}
    return df.withColumns({c: F.coalesce(clean[c], F.lit(fill[c]).cast("double")) for c in cols})


def exact_percentiles(df: DataFrame, cols, probs, accuracy: int = 10_000) -> dict:
    """Exact interpolated percentiles per column: ``{col: [q(p) for p in probs]}``.

    q(p) interpolates linearly between the values at 0-based ranks
    ``floor(p (n - 1))`` and ``ceil(p (n - 1))`` of the n non-NULL values.
    """
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    counts = vals.agg(*[F.count(c).alias(c) for c in cols]).first()
    places = {(c, p): p * (counts[c] - 1) for c in cols for p in probs if counts[c]}
    found = values_at_ranks(vals, {(c, r) for (c, _), pos in places.items() for r in (int(pos // 1), int(-(-pos // 1)))},
                            counts, accuracy)

    def value(c, p):
        if (c, p) not in places:
            return None
        pos = places[c, p]
        low, high = found[c, int(pos // 1)], found[c, int(-(-pos // 1))]
        return low + (high - low) * (pos - int(pos // 1))

    return {c: [value(c, p) for p in probs] for c in cols}


def values_at_ranks(vals: DataFrame, ranks: set[tuple[str, int]], counts, accuracy: int = 10_000) -> dict:
    """The value at each (column, 0-based ascending rank); ``counts`` has each column's non-NULL values.

    Every rank is found by narrowing: a sketch of the values still in question
    proposes three, and a counting pass tells whether one of them holds the
    rank or between which two it lies.  A pass leaves about one in
    ``accuracy / 4`` values in question, frequent values are found at once,
    and only counts reach the driver.
    """
    found: dict[tuple, float] = {}
    # (column, rank) -> values between low and high, how many are below them, and how many there are
    open_ranks = {(c, r): (None, None, 0, counts[c]) for c, r in ranks}
    while open_ranks:
        keys, aggs = list(open_ranks), []
        for i, (c, r) in enumerate(keys):
            low, high, below, inside = open_ranks[c, r]
            x, share = F.col(c), (r - below + 0.5) / inside
            for bound, keep in ((low, x > F.lit(low)), (high, x < F.lit(high))):
                x = x if bound is None else F.when(keep, x)
            near = [min(1.0, max(0.0, share + d / accuracy)) for d in (-2, 0, 2)]
            aggs.append(F.percentile_approx(x, near, accuracy).alias(f"q{i}"))
        sketch, aggs = vals.agg(*aggs).first(), []
        for i, (c, _) in enumerate(keys):
            for j, v in enumerate(sketch[f"q{i}"]):
                aggs += [F.count_if(F.col(c) < F.lit(v)).alias(f"b{i}_{j}"), F.count_if(F.col(c) <= F.lit(v)).alias(f"t{i}_{j}")]
        checked = vals.agg(*aggs).first()
        for i, (c, r) in enumerate(keys):
            low, high, below, inside = open_ranks.pop((c, r))
            above = below + inside
            for j, v in enumerate(sketch[f"q{i}"]):
                under, until = checked[f"b{i}_{j}"], checked[f"t{i}_{j}"]
                if under <= r < until:
                    found[c, r] = v
                elif until <= r and until > below:
                    low, below = v, until
                elif under > r and under < above:
                    high, above = v, under
            if (c, r) not in found:
                open_ranks[c, r] = (low, high, below, above - below)
    return found


def clip_outliers(df: DataFrame, cols, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Each column clipped to its [q(lo), q(hi)] percentiles, as DOUBLE."""
    bounds = exact_percentiles(df, cols, [lo, hi])
    out = {}
    for c in cols:
        q = bounds[c]
        x = F.col(c).cast("double")
        if q is None:
            out[c] = x
            continue
        out[c] = (F.when(x.isNull(), x).when(x < F.lit(q[0]), F.lit(q[0]))
                  .when(x > F.lit(q[1]), F.lit(q[1])).otherwise(x))
    return df.withColumns(out)


def approx_bounds(df: DataFrame, cols, lo: float = 0.01, hi: float = 0.99,
                  accuracy: int = 10000) -> DataFrame:
    """Approximate [lo, hi] percentiles per column, one row per column.

    All columns are sketched in the same single pass; the sketch is bounded
    by ``accuracy`` whatever the table size.
    """
    sk = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [lo, hi], accuracy).alias(c)
                  for c in cols])
    stacked = sk.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("q")) for c in cols])).alias("s"))
    return stacked.select("s.column_name",
                          F.col("s.q")[0].alias("lo_value"), F.col("s.q")[1].alias("hi_value"))


def class_counts(df: DataFrame, label: str = "label") -> tuple[int, int]:
    """(positives, negatives): one aggregate job."""
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: positives, negatives and negatives / positives (NULL without positives)."""
    return df.agg(F.count_if(F.col(label) == 1).alias("positives"),
                  F.count_if(F.col(label) == 0).alias("negatives")).select(
        "positives", "negatives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("ratio"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``tree_weight`` (positives weigh negatives / positives) and
    ``balanced_weight`` (n / (2 n_label)); NULL when a class is empty."""
    pos, neg = class_counts(df, label)
    n = pos + neg
    empty = pos == 0 or neg == 0
    y = F.col(label)
    if empty:
        tree = bal = F.lit(None).cast("double")
    else:
        tree = F.when(y == 1, F.lit(neg / pos)).otherwise(F.lit(1.0))
        bal = F.when(y == 1, F.lit(n / (2 * pos))).otherwise(F.lit(n / (2 * neg)))
    return df.withColumn("tree_weight", tree).withColumn("balanced_weight", bal)


def oversample_factor(pos: int, neg: int) -> int:
    """``max(1, round(neg / pos))`` with halves rounded up; 1 without positives."""
    if pos == 0:
        return 1
    return max(1, int(math.floor(neg / pos + 0.5)))


def rebalance_classes(df: DataFrame, label: str = "label") -> DataFrame:
    """Deterministic over-sampling: each positive appears k times (copy 1..k)."""
    pos, neg = class_counts(df, label)
    k = oversample_factor(pos, neg)
    copies = F.when(F.col(label) == 1, F.sequence(F.lit(1), F.lit(k))).otherwise(F.array(F.lit(1)))
    return df.withColumn("copy", F.explode(copies)).withColumn("copy", F.col("copy").cast("int"))


def undersample_classes(df: DataFrame, label: str = "label", key: str = "id", seed: int = 0) -> DataFrame:
    """The smaller class whole and equally many rows of the larger one, drawn without replacement.

    The draw takes the rows whose hash of (seed, key) is least, so it depends
    on neither the layout nor the other columns.  Their places come from a
    distributed sort.  No rows remain if a class is empty.
    """
    pos, neg = class_counts(df, label)
    if pos == neg:
        return df
    larger = F.col(label) == F.lit(int(pos > neg))
    drawn = with_position(df.where(larger), [uniform_hash(F.col(key), seed), F.col(key)], "_place").where(
        F.col("_place") <= min(pos, neg)).drop("_place")
    return df.where(~larger).unionByName(drawn)


def population_drift(base: DataFrame, scored: DataFrame, cols, bins: int = 10, together: int = 5) -> DataFrame:
    """(feature, base_mean, scored_mean, psi): how far each feature's distribution moved.

    The population stability index over the tenths of ``base``, whose edges
    are exact values at their ranks.  Features must not be NULL.  psi and the
    mean of an empty side are NULL.  Edges are found for ``together`` features
    at a time, which bounds the width of one aggregate.
    """
    n, m = base.count(), scored.count()
    edges: dict[str, list[float]] = {c: [] for c in cols}
    places = sorted({-(-k * n // bins) - 1 for k in range(1, bins)}) if n else []
    for i in range(0, len(cols), together):
        some = cols[i:i + together]
        found = values_at_ranks(base.select(some), {(c, r) for c in some for r in places}, dict.fromkeys(some, n))
        edges |= {c: sorted({found[c, r] for r in places}) for c in some}
    above = lambda c: sum(((F.col(c) > F.lit(e)).cast("int") for e in edges[c]), F.lit(0))
    counts = {}
    for side, rows in enumerate((base, scored)):
        cells = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), above(c).alias("bin")) for c in cols])).alias("x"))
        for r in cells.groupBy("x.c", "x.bin").count().collect():
            counts.setdefault(r["c"], {}).setdefault(r["bin"], [0, 0])[side] = r["count"]
    means = [rows.agg(*[F.avg(c).alias(c) for c in cols]).first() for rows in (base, scored)]
    out = []
    for c in cols:
        psi = 0.0
        for b, s in counts.get(c, {}).values():
            if not b or not s:
                b, s = b + 0.5, s + 0.5
            psi += (s / m - b / n) * math.log((s / m) / (b / n)) if n and m else 0.0
        out.append((c, means[0][c], means[1][c], psi if n and m else None))
    return base.sparkSession.createDataFrame(out, "feature STRING, base_mean DOUBLE, scored_mean DOUBLE, psi DOUBLE")


def uniform_hash(key: Column, seed: int) -> Column:
    """A reproducible uniform number in [0, 1) from (seed, key) alone."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / F.lit(float(1 << 52))


def holdout_split(df: DataFrame, key: str = "id", seed: int = 0, test: float = 0.2) -> DataFrame:
    """Add ``split`` = 'test' for a ``test`` share of rows, else 'train'.

    Decided by a hash of (seed, key), so it does not depend on partitioning,
    row order, other rows or labels.
    """
    u = uniform_hash(F.col(key), seed)
    return df.withColumn("split", F.when(u < F.lit(test), F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, k: int = 5, label: str = "label", key: str = "id",
                     seed: int = 0) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that each class is spread evenly over the folds.

    Rows are put in (label, hash, id) order with exact distributed positions;
    consecutive rows of a class cycle through the folds.
    """
    order = [F.col(label), uniform_hash(F.col(key), seed), F.col(key)]
    return (with_position(df, order, "_pos")
            .withColumn("fold", ((F.col("_pos") - 1) % F.lit(k)).cast("int")).drop("_pos"))


def standardize(df: DataFrame, fit_on: DataFrame, cols, prefix: str = "z_") -> DataFrame:
    """z-scores with mean and population deviation fitted on ``fit_on``; 0 when
    the deviation is 0."""
    row = fit_on.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out[f"{prefix}{c}"] = (F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s))
    return df.withColumns(out)


def auc_rank_sum(df: DataFrame, score: str, label: str = "label") -> float | None:
    """ROC AUC as the Mann-Whitney statistic; ties count one half.

    MLlib's evaluator without down-sampling (``numBins=0``) sorts the scores
    with a distributed range sort and integrates the exact ROC curve, whose
    tied scores form one segment; that area equals the rank-sum statistic.
    NULL when a class is absent.
    """
    pos, neg = class_counts(df, label)
    if pos == 0 or neg == 0:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias("_s"),
                                       F.col(label).cast("double").alias("_y"))))


def binary_metrics(spark: SparkSession, df: DataFrame, prob: str = "probability",
                   label: str = "label", threshold: float = 0.5) -> DataFrame:
    """One row: rows, accuracy, ROC AUC and the AUC of hard predictions.

    The hard-label AUC equals balanced accuracy: (TPR + TNR) / 2.
    """
    pred = (F.col(prob) > F.lit(threshold)).cast("int")
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(pred == F.col(label)).alias("hit"),
                 F.count_if((pred == 1) & (F.col(label) == 1)).alias("tp"),
                 F.count_if((pred == 0) & (F.col(label) == 0)).alias("tn"),
                 F.count_if(F.col(label) == 1).alias("p"),
                 F.count_if(F.col(label) == 0).alias("ng")).first()
    n, p, ng = row["n"], row["p"], row["ng"]
    acc = row["hit"] / n if n else None
    auc = auc_rank_sum(df, prob, label)
    hard = (row["tp"] / p + row["tn"] / ng) / 2.0 if p and ng else None
    return spark.createDataFrame([(n, acc, auc, hard)],
                                 "rows BIGINT, accuracy DOUBLE, auc DOUBLE, hard_auc DOUBLE")


def holdout_metrics(df: DataFrame, prob: str = "probability", label: str = "label",
                    eps: float = 1e-15) -> DataFrame:
    """One row: rows, accuracy at 0.5, mean cross-entropy with clipped p."""
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    ce = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(F.lit(1.0) - p))
    hit = ((F.col(prob) > 0.5) == (F.col(label) == 1)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"),
                  F.avg(ce).alias("cross_entropy"))
