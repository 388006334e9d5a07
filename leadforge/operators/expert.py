"""Weighted expert score (0-100), activeness, distributions and segments.

The score is relative: seven activity counts and the final weighted sum are
min-max scaled over the whole approved population.  Those extremes are one-row
aggregates; they are computed by one Spark job each and folded into the plan
as literals, so scoring itself is a narrow map with no join or window.
Restrictions (watchlists, winners, ...) are applied after scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.points import (
    band_points, capped_points, code_points, linear_points, minmax_points, weighted_sum,
)
from ..functions.timestamps import AS_OF
from .profile import with_tenure

SCALED_COUNTS = ["win", "tender", "se_tender", "bidconcern", "se_bidconcern", "login", "se_login"]


@dataclass(frozen=True)
class ScoreSpec:
    """Weights of the four criteria and of the features inside each criterion.

    Each group's weights are divided by their sum (0.7, 0.8, 1, 0.85).
    """
    criteria: tuple = (("commerce", 0.2), ("technical", 0.3), ("price_score", 0.1), ("credit", 0.4))
    commerce: tuple = (("attach", 0.1), ("type", 0.2), ("fund", 0.3), ("service_average", 0.1))
    technical: tuple = (("instock_service", 0.1), ("instock_product", 0.15),
                        ("instock_deliverspeed", 0.25), ("win", 0.3))
    price: tuple = (("price", 1.0),)
    credit: tuple = (("tender", 0.1), ("se_tender", 0.1), ("bidconcern", 0.1),
                     ("se_bidconcern", 0.1), ("login", 0.1), ("se_login", 0.1),
                     ("integrity", 0.15), ("contract_rate", 0.05), ("instock_honesty", 0.05))
    # Company type codes: 1 is the best company form, 3 the weakest.
    type_points: dict = field(default_factory=lambda: {1: 100, 2: 50, 3: 0})
    # Registered capital bands, right-closed: <=1e3, <=1e4, <=1e5, <=5e5, above.
    fund_edges: tuple = (1e3, 1e4, 1e5, 5e5)
    fund_points: tuple = (10, 30, 60, 80, 100)


DEFAULT_SPEC = ScoreSpec()


def _group_divisor(group) -> float:
    # Rounded so that e.g. 0.1 + 0.2 + 0.3 + 0.1 divides by exactly 0.7.
    return round(sum(w for _, w in group), 12)


def count_ranges(profile: DataFrame, cols=SCALED_COUNTS) -> dict[str, tuple]:
    """Population (min, max) of each scaled count: one aggregate job, one row."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    row = profile.agg(*aggs).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def feature_points(profile: DataFrame, ranges: dict[str, tuple],
                   spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Points of every scored feature, as ``p_<feature>`` columns."""
    c = F.col
    pts = {
        "p_attach": capped_points(c("attach_count"), 5, 100),
        "p_type": code_points(c("type"), spec.type_points),
        "p_fund": band_points(c("fund"), spec.fund_edges, spec.fund_points),
        "p_integrity": linear_points(c("integrity"), 2),
        "p_contract_rate": linear_points(c("contract_rate"), 100),
    }
    for r in ["service_average", "instock_service", "instock_product", "instock_deliverspeed",
              "price", "instock_honesty"]:
        pts[f"p_{r}"] = linear_points(c(r), 20)
    for k in SCALED_COUNTS:
        lo, hi = ranges[k]
        pts[f"p_{k}"] = minmax_points(c(k), lo, hi)
    return profile.withColumns(pts)


def criterion_columns(spec: ScoreSpec = DEFAULT_SPEC) -> dict:
    """Column expressions of the four criteria over ``p_*`` points columns."""
    def crit(group):
        return weighted_sum([(w, F.col(f"p_{n}")) for n, w in group], _group_divisor(group))
    return {
        "commerce": crit(spec.commerce),
        "technical": crit(spec.technical),
        "price_score": crit(spec.price),
        "credit": crit(spec.credit),
    }


def criterion_scores(profile: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Four weighted criterion scores per profile account."""
    pts = feature_points(profile, count_ranges(profile), spec)
    return pts.withColumns(criterion_columns(spec)).select(
        "id", "commerce", "technical", "price_score", "credit")


def with_expert_score(profile: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Profile rows with ``raw`` and ``score`` (min-max scaled raw) added."""
    pts = feature_points(profile, count_ranges(profile), spec)
    crit = pts.withColumns(criterion_columns(spec))
    raw = weighted_sum([(w, F.col(n)) for n, w in spec.criteria])
    scored = crit.withColumn("raw", raw)
    row = scored.agg(F.min("raw").alias("lo"), F.max("raw").alias("hi")).first()
    keep = profile.columns + ["raw"]
    return scored.select(*keep).withColumn("score", minmax_points(F.col("raw"), row["lo"], row["hi"]))


def expert_scores(profile: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """id, raw, score per profile account."""
    return with_expert_score(profile, spec).select("id", "raw", "score")


def activeness(years, tender, se_tender, login, se_login, w1: float = 0.7, w2: float = 0.3):
    """``2 years (w1 se_tender / tender + w2 se_login / login)``; a term is 0 when
    its denominator is 0 or NULL.  Not capped."""
    def ratio(num, den):
        return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num / den)
    return F.lit(2.0) * years * (F.lit(w1) * ratio(se_tender, tender) + F.lit(w2) * ratio(se_login, login))


def with_activeness(df: DataFrame, w1: float = 0.7, w2: float = 0.3) -> DataFrame:
    """Add ``activeness`` using the frame's ``years`` column."""
    c = F.col
    return df.withColumn("activeness", activeness(c("years"), c("tender"), c("se_tender"),
                                                  c("login"), c("se_login"), w1, w2))


def scored_population(profile: DataFrame, as_of: str = AS_OF, spec: ScoreSpec = DEFAULT_SPEC,
                      w1: float = 0.7, w2: float = 0.3) -> DataFrame:
    """Profile rows with score, approval tenure (days, years) and activeness."""
    scored = with_expert_score(profile, spec)
    return with_activeness(with_tenure(scored, as_of, mode="approval"), w1, w2)


def account_activeness(profile: DataFrame, as_of: str = AS_OF, w1: float = 0.7,
                       w2: float = 0.3) -> DataFrame:
    """id, years (approval tenure), activeness."""
    return with_activeness(with_tenure(profile, as_of, mode="approval"), w1, w2).select(
        "id", "years", "activeness")


def score_histogram(spark: SparkSession, scores: DataFrame, col: str = "score",
                    width: float = 10.0, bins: int = 10, closed_top: bool = True) -> DataFrame:
    """Counts in ``bins`` bands of ``width``; every band present.

    With ``closed_top`` the top value (100) falls in the last band; without it
    values at or above ``width * bins`` are not counted.
    """
    s = F.col(col)
    b = F.floor(s / F.lit(width)).cast("int")
    if closed_top:
        b = F.when(b >= bins, F.lit(bins - 1)).otherwise(b)
    counted = (scores.filter(s.isNotNull()).select(b.alias("bin"))
               .filter((F.col("bin") >= 0) & (F.col("bin") < bins))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("accounts")))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counted, "bin", "left")
            .select("bin",
                    (F.col("bin") * F.lit(width)).cast("double").alias("lower"),
                    (F.col("bin") * F.lit(width) + F.lit(width)).cast("double").alias("upper"),
                    F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts")))


def low_score_histogram(spark: SparkSession, scores: DataFrame, cap: float = 40.0) -> DataFrame:
    """Scores up to ``cap`` rescaled to 0-100 over that subset, then binned."""
    low = scores.filter(F.col("score") <= F.lit(cap))
    row = low.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    rescaled = low.select(minmax_points(F.col("score"), row["lo"], row["hi"]).alias("score"))
    return score_histogram(spark, rescaled)


SEGMENTS = ["new", "old_low", "old_high"]
TIERS = ["asleep", "fading", "active"]


def segment_of(years, score, new_years: float = 0.5, low_score: float = 20.0):
    """'new' (tenure <= 0.5 years), 'old_low' (score <= 20), 'old_high' (> 20)."""
    return (F.when(years <= F.lit(new_years), F.lit("new"))
            .when(score <= F.lit(low_score), F.lit("old_low"))
            .when(score > F.lit(low_score), F.lit("old_high")))


def tier_of(act, asleep: float = 0.1, fading: float = 0.4):
    """'asleep' (<= 0.1), 'fading' (<= 0.4) or 'active'."""
    return (F.when(act <= F.lit(asleep), F.lit("asleep"))
            .when(act <= F.lit(fading), F.lit("fading"))
            .when(act > F.lit(fading), F.lit("active")))


def _labelled_counts(spark: SparkSession, df: DataFrame, label_col: str, labels: list[str],
                     out_name: str) -> DataFrame:
    counted = (df.filter(F.col(label_col).isNotNull())
               .groupBy(label_col).agg(F.count(F.lit(1)).alias("accounts")))
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], f"_o INT, {label_col} STRING")
    return (frame.join(counted, label_col, "left")
            .select(F.col(label_col).alias(out_name),
                    F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"), "_o"))


def with_segments(population: DataFrame) -> DataFrame:
    """Add ``segment`` and, for old_high accounts, ``tier``."""
    seg = population.withColumn("segment", segment_of(F.col("years"), F.col("score")))
    return seg.withColumn("tier", F.when(F.col("segment") == "old_high", tier_of(F.col("activeness"))))


def segment_counts(spark: SparkSession, population: DataFrame) -> DataFrame:
    """Accounts per segment, all three segments present."""
    out = _labelled_counts(spark, with_segments(population), "segment", SEGMENTS, "segment")
    return out.orderBy("_o").drop("_o")


def activeness_tiers(spark: SparkSession, population: DataFrame) -> DataFrame:
    """Old high-scoring accounts per activity tier, all three tiers present."""
    out = _labelled_counts(spark, with_segments(population), "tier", TIERS, "tier")
    return out.orderBy("_o").drop("_o")


def group_segments(spark: SparkSession, population: DataFrame, ids: DataFrame) -> DataFrame:
    """Segments and tiers (six rows) of the population accounts listed in ``ids``.

    ``ids`` is reduced to distinct ids and semi-joined, so repeated ids count once.
    """
    members = with_segments(population).join(ids.select("id").distinct(), "id", "left_semi")
    seg = _labelled_counts(spark, members, "segment", SEGMENTS, "label").withColumn("kind", F.lit("segment"))
    tier = (_labelled_counts(spark, members, "tier", TIERS, "label").withColumn("kind", F.lit("tier"))
            .withColumn("_o", F.col("_o") + 3))
    return seg.unionByName(tier).orderBy("_o").select("kind", "label", "accounts")


def missing_ids(ids: DataFrame, profile: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct ids absent from the profile, flagged ``known`` if an account exists."""
    missing = ids.select("id").distinct().join(profile.select("id"), "id", "left_anti")
    known = accounts.select("id", F.lit(True).alias("known"))
    return (missing.join(known, "id", "left")
            .select("id", F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def recent_winners(bids: DataFrame, since: str = "2019-01-01 00:00:00") -> DataFrame:
    """Suppliers with a won bid at or after ``since``: distinct wins, last win time."""
    won = bids.filter((F.col("iswin") == 1) &
                      (F.col("tendertime") >= F.lit(since).try_cast("timestamp_ntz")))
    return (won.groupBy("supplier_id")
            .agg(F.count_distinct("bid_id").cast("bigint").alias("wins"),
                 F.max("tendertime").alias("last_win_at")))


def approx_quantiles(df: DataFrame, col: str, probs, accuracy: int = 10000,
                     out: str = "score") -> DataFrame:
    """Approximate quantiles of one column (Greenwald-Khanna sketch), one row each.

    The sketch is merged across partitions, so memory per task is bounded by
    ``accuracy`` whatever the table size.
    """
    probs = [float(p) for p in probs]
    sketch = df.agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    grid = F.array(*[F.lit(p) for p in probs])
    return (sketch.select(F.posexplode("_q").alias("_i", out))
            .select(F.element_at(grid, F.col("_i") + 1).alias("quantile"),
                    F.col(out).cast("double").alias(out)))
