"""Whether a call makes an account buy: called accounts against equally promising ones that nobody called."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .history import HISTORY_FEATURES
from .models import positive_probability
from .ranking import with_position

QUIET = 2                 # periods without a call before an account is compared
GROUPS = 5


def with_calls(table: DataFrame, names: DataFrame, sent: DataFrame) -> DataFrame:
    """Rows of a period table that weren't called in the QUIET periods before, with ``called`` (0 or 1).

    ``names`` gives each account's (id, name).  The call lists become one row
    per period and name before they meet the accounts.
    """
    ago = F.explode(F.sequence(F.lit(0), F.lit(QUIET))).alias("ago")
    calls = (sent.where("period is not null and name is not null").select("period", "name", ago)
             .groupBy((F.col("period") + F.col("ago")).alias("period"), "name")
             .agg(F.min("ago").alias("latest"), F.max("ago").alias("earliest")))
    return (table.join(names.select("id", "name"), "id").join(calls, ["period", "name"], "left")
            .where("coalesce(earliest, 0) = 0")
            .select(table.columns + [F.col("latest").isNotNull().cast("int").alias("called")]))


def call_probabilities(rows: DataFrame, sizes: dict[int, tuple[int, int]], features=HISTORY_FEATURES) -> DataFrame:
    """``rows`` with each account's ``probability`` to be called, by one logistic model per period.

    ``sizes`` gives each period's (rows, called).  Where all or none are
    called, the probability is their share.  Outcomes are never used.
    """
    logs = [f"_log_{c}" for c in features]
    data = rows.withColumns({f"_log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0))) for c in features})
    scored = []
    for period, (n, called) in sorted(sizes.items()):
        part = data.where(F.col("period") == period)
        if 0 < called < n:
            model = Pipeline(stages=[
                VectorAssembler(inputCols=logs, outputCol="_x"),
                LogisticRegression(featuresCol="_x", labelCol="called", regParam=1.0 / n, maxIter=100),
            ]).fit(part)
            part = positive_probability(model.transform(part))
        else:
            part = part.withColumn("probability", F.lit(called / n))
        scored.append(part.select(*rows.columns, "probability"))
    return reduce(DataFrame.unionByName, scored) if scored else rows.withColumn("probability", F.lit(None).cast("double"))


def with_fifth(scored: DataFrame, sizes: dict[int, tuple[int, int]]) -> DataFrame:
    """Each period's rows in GROUPS equal parts (column ``fifth``) by ascending probability, then id."""
    before, limits = 0, []
    for period, (n, _) in sorted(sizes.items()):
        limits.append((period, before, n))
        before += n
    limits = scored.sparkSession.createDataFrame(limits, "period int, before bigint, n bigint")      # one row per period
    placed = with_position(scored, [F.col("period"), F.col("probability"), F.col("id")], "place")
    return (placed.join(F.broadcast(limits), "period")
            .withColumn("fifth", F.expr(f"int({GROUPS} * (place - before - 1) div n) + 1")).drop("place", "before", "n"))


def uplift(rows: DataFrame) -> DataFrame:
    """Buyers among called and uncalled accounts per period and fifth, and the difference of their shares."""
    called, bought = F.col("called") == 1, F.col("converted") == 1
    counts = rows.groupBy("period", "fifth").agg(
        F.count("*").alias("accounts"), F.count_if(called).alias("called"), F.count_if(called & bought).alias("called_buyers"),
        F.count_if(~called).alias("uncalled"), F.count_if(~called & bought).alias("uncalled_buyers"))
    found = counts.withColumn("uplift", F.try_divide("called_buyers", "called") - F.try_divide("uncalled_buyers", "uncalled"))
    period = Window.partitionBy("period")                                     # at most GROUPS rows each
    weight = F.when(F.col("uplift").isNotNull(), F.col("called"))
    return found.withColumn("period_uplift", F.try_divide(F.sum(F.col("uplift") * weight).over(period), F.sum(weight).over(period)))


def feature_balance(rows: DataFrame, features=HISTORY_FEATURES) -> DataFrame:
    """Mean of each feature over called and uncalled accounts per period and fifth; alike means make the comparison fair."""
    long = rows.select("period", "fifth", "called", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])).alias("x"))
    value = F.col("x.value")
    return long.groupBy("period", "fifth", F.col("x.feature").alias("feature")).agg(
        F.avg(F.when(F.col("called") == 1, value)).alias("called_mean"),
        F.avg(F.when(F.col("called") == 0, value)).alias("uncalled_mean"), F.stddev_pop(value).alias("spread"))
