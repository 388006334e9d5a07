"""Turning scored accounts into ranked, quota-limited and routed call lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.leads import FEEDBACK_COLUMNS, region_group
from .ranking import by_score_then_id, top_k, with_position

# New accounts are called at three onboarding touchpoints, in years of tenure:
# up to about one week, about weeks 4-5 and about weeks 8-9 (inclusive bounds).
TOUCHPOINT_WINDOWS = ((None, 0.0192), (0.0685, 0.0959), (0.1507, 0.1781))


def touchpoint_filter(df: DataFrame, windows=TOUCHPOINT_WINDOWS, years: str = "years") -> DataFrame:
    """Rows whose tenure lies in one of the touchpoint windows."""
    y = F.col(years)
    cond = None
    for lo, hi in windows:
        c = (y <= F.lit(hi)) if lo is None else y.between(F.lit(lo), F.lit(hi))
        cond = c if cond is None else (cond | c)
    return df.filter(cond)


def threshold_filter(df: DataFrame, p: float = 0.5, col: str = "probability",
                     inclusive: bool = False) -> DataFrame:
    """Leads: probability above ``p`` (at or above with ``inclusive``)."""
    c = F.col(col)
    return df.filter(c >= F.lit(p) if inclusive else c > F.lit(p))


def ranked_leads(scored: DataFrame, p: float = 0.5) -> DataFrame:
    """All leads above ``p`` with an exact 1..n position (probability desc, id asc)."""
    ranked = with_position(threshold_filter(scored, p), by_score_then_id())
    return ranked.withColumn("position", F.col("position").cast("int"))


def top_leads(scored: DataFrame, k: int = 50, p: float = 0.5, name: str = "rank") -> DataFrame:
    """The ``k`` best leads above ``p``."""
    return top_k(threshold_filter(scored, p), by_score_then_id(), k, name)


def quota_merge(old_leads: DataFrame, new_leads: DataFrame, old_quota: int = 220,
                new_quota: int = 30) -> DataFrame:
    """The best ``old_quota`` old leads followed by the best ``new_quota`` new leads.

    The list is not re-sorted and an unused quota is not handed to the other
    cohort.  Both parts are distributed top-k results, so the final numbering
    runs over at most ``old_quota + new_quota`` rows.
    """
    order = by_score_then_id()
    old = old_leads.orderBy(*order).limit(old_quota).withColumn("_c", F.lit(0))
    new = new_leads.orderBy(*order).limit(new_quota).withColumn("_c", F.lit(1))
    both = old.unionByName(new)
    w = Window.orderBy(F.col("_c"), *order)
    return both.withColumn("position", F.row_number().over(w).cast("int")).drop("_c")


def route_of(position, province, head: int = 50):
    """'product' for the first ``head`` positions, then the region group."""
    return F.when(position <= F.lit(head), F.lit("product")).otherwise(region_group(province))


def dispatch_routing(leads: DataFrame, head: int = 50) -> DataFrame:
    """Add the calling team of every lead."""
    return leads.withColumn("route", route_of(F.col("position"), F.col("province"), head))


def call_sheet(routed: DataFrame, blank_cols=FEEDBACK_COLUMNS) -> DataFrame:
    """Lead identity, route and blank feedback columns; the probability is hidden."""
    blanks = [F.lit(None).cast("string").alias(c) for c in blank_cols]
    return routed.select("position", "id", "name", "province", "route", *blanks)


def regional_top_k(leads: DataFrame, head: int = 50, k: int = 100) -> DataFrame:
    """Top ``head`` leads overall (team 'top'), then the next ``k`` of each region.

    The head is a bounded top-k, so removing it is an anti join against at
    most ``head`` ids; each regional list is another bounded top-k.
    """
    order = by_score_then_id()
    top = top_k(leads, order, head).withColumn("team", F.lit("top"))
    rest = (leads.join(F.broadcast(top.select("id")), "id", "left_anti")
            .withColumn("_region", region_group(F.col("province"))))
    parts = [top]
    for team in ("yangtze_delta", "other"):
        parts.append(top_k(rest.filter(F.col("_region") == team).drop("_region"), order, k)
                     .withColumn("team", F.lit(team)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("team", "rank", "id", "name", "province", "probability")


def team_counts(spark: SparkSession, regional: DataFrame) -> DataFrame:
    """Number of leads per team, every team present."""
    frame = spark.createDataFrame([("top",), ("yangtze_delta",), ("other",)], "team STRING")
    counted = regional.groupBy("team").agg(F.count(F.lit(1)).alias("leads"))
    return frame.join(counted, "team", "left").select(
        "team", F.coalesce(F.col("leads"), F.lit(0)).cast("bigint").alias("leads"))


def predicted_class(scores: list) -> F.Column:
    """Index of the largest class score; ties go to the lowest index."""
    arr = F.array(*scores)
    return (F.array_position(arr, F.array_max(arr)) - F.lit(1)).cast("int")


CLASS_NAMES = ["refuse", "accept", "uncertain"]


def predicted_class_counts(spark: SparkSession, df: DataFrame, class_col: str = "class_id") -> DataFrame:
    """Rows per predicted class, all three classes present."""
    frame = spark.createDataFrame(list(enumerate(CLASS_NAMES)), "class_id INT, class_name STRING")
    counted = df.groupBy(F.col(class_col).alias("class_id")).agg(F.count(F.lit(1)).alias("accounts"))
    return (frame.join(counted, "class_id", "left")
            .select("class_id", "class_name",
                    F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"))
            .orderBy("class_id"))


BANDS = ["high", "middle", "low"]


def probability_bands(spark: SparkSession, df: DataFrame, col: str = "probability") -> DataFrame:
    """Rows with probability >= 0.5, in [0.4, 0.5) and below 0.4."""
    p = F.col(col)
    band = F.when(p >= 0.5, "high").when(p >= 0.4, "middle").when(p < 0.4, "low")
    counted = df.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("accounts"))
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(BANDS)], "_o INT, band STRING")
    return (frame.join(counted, "band", "left")
            .orderBy("_o")
            .select("band", F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts")))


def head_fraction(df: DataFrame, frac: float, order: list) -> DataFrame:
    """The first ``floor(n * frac)`` rows of ``order``.

    The cut grows with the table, so it is taken from exact positions rather
    than a single-partition ``limit``.
    """
    n = df.count()
    keep = int(n * frac)
    return with_position(df, order, "_pos").filter(F.col("_pos") <= keep).drop("_pos")
