"""What was known of each account when a campaign period began, and models
that are trained on the past only.

Every source is reduced to one row per account with a few conditional counts
for each period before it meets a join, so no period repeats a scan and no
range join touches the click log.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import EPOCH, elapsed_days, ntz, parse_time_text, years_of
from .events import DECLARED_TYPES, account_owners
from .models import positive_probability, stable_layout

#: First midnight of each campaign period, and the end of the last one.
PERIOD_STARTS = [date(2019 + m // 12, m % 12 + 1, 1) for m in range(4, 13)]
HALF_YEAR = 182           # days
HISTORY_FEATURES = ["years", "tenders", "se_tenders", "wins", "operations"]


def _moment(day: date) -> Column:
    return ntz(f"{day} 00:00:00")


def _per_period(starts: list[date], counts) -> list[Column]:
    """One column ``p<i>`` per period, holding the struct of conditional counts that ``counts(start)`` names."""
    return [F.struct(*[F.count_if(c).alias(n) for n, c in counts(_moment(s)).items()]).alias(f"p{i}")
            for i, s in enumerate(starts)]


def bid_history(bids: DataFrame, starts: list[date]) -> DataFrame:
    """(id, p0, p1, ...): tenders, recent tenders and wins of each supplier before each start."""
    t, recent = F.col("tendertime"), F.expr(f"INTERVAL {HALF_YEAR} DAYS")
    return (bids.where(t < _moment(starts[-1])).select("bid_id", "supplier_id", "tendertime", "iswin").dropDuplicates(["bid_id"])
            .groupBy(F.col("supplier_id").alias("id")).agg(*_per_period(starts, lambda s: {
                "tenders": t < s, "se_tenders": (t < s) & (t >= s - recent), "wins": (t < s) & (F.col("iswin") == 1)})))


def operation_history(log: DataFrame, users: DataFrame, accounts: DataFrame, starts: list[date]) -> DataFrame:
    """(id, p0, p1, ...): declared operations of the half-year before each start that had arrived by then."""
    at, arrived, recent = F.col("created_at"), F.col("received_at"), F.expr(f"INTERVAL {HALF_YEAR} DAYS")
    known = log.where(F.col("user_id").isNotNull() & F.col("operator_type").isin(DECLARED_TYPES)
                      & (at >= _moment(starts[0]) - recent) & (at < _moment(starts[-1])) & (arrived < _moment(starts[-1])))
    per_user = (known.select("log_id", "user_id", "created_at", "received_at").dropDuplicates(["log_id"])
                .groupBy("user_id").agg(*_per_period(starts, lambda s: {
                    "operations": (at < s) & (arrived < s) & (at >= s - recent)})))
    return (per_user.join(account_owners(users, accounts), "user_id").groupBy(F.col("company_id").alias("id"))
            .agg(*[F.struct(F.sum(f"p{i}.operations").alias("operations")).alias(f"p{i}") for i in range(len(starts))]))


def training_periods(accounts: DataFrame, bids: DataFrame, log: DataFrame, users: DataFrame, owners: DataFrame,
                     signups: DataFrame, starts: list[date] = PERIOD_STARTS) -> DataFrame:
    """One row per period and account that existed and had not bought when the period began.

    ``accounts`` carry one name each (column ``name``, unique) and their stored
    times; ``owners`` are the accounts that users may belong to.  ``starts``
    ends with the end of the last period.  A name buys once, at its earliest
    ``paid_at``, in whatever period the purchase was booked.
    """
    *begins, end = starts
    bought = signups.where("name is not null").groupBy("name").agg(F.min("paid_at").alias("bought"))
    since = F.greatest(*[F.coalesce(parse_time_text(c), ntz(EPOCH)) for c in ("regchecktime", "createtime")])
    rows = (accounts.select("id", "name", since.alias("since")).join(bought, "name", "left")
            .join(bid_history(bids, begins).withColumnsRenamed({f"p{i}": f"b{i}" for i in range(len(begins))}), "id", "left")
            .join(operation_history(log, users, owners, begins), "id", "left"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    periods = [F.struct(
        F.lit(i + 1).alias("period"), _moment(s).alias("start"), _moment(n).alias("next"),
        years_of(elapsed_days(F.col("since"), f"{s} 00:00:00")).alias("years"),
        *[count(f"b{i}.{c}").alias(c) for c in ("tenders", "se_tenders", "wins")],
        count(f"p{i}.operations").alias("operations")) for i, (s, n) in enumerate(zip(begins, [*begins[1:], end]))]
    return (rows.select("id", "since", "bought", F.explode(F.array(*periods)).alias("x")).select("id", "since", "bought", "x.*")
            .where((F.col("since") <= F.col("start")) & (F.col("bought").isNull() | (F.col("bought") >= F.col("start"))))
            .select("period", "id", *HISTORY_FEATURES, F.coalesce(F.col("bought") < F.col("next"), F.lit(False)).cast("int").alias("converted")))


def past_only_scores(table: DataFrame, sizes: dict[int, tuple[int, int]], features=HISTORY_FEATURES) -> DataFrame | None:
    """(period, id, converted, probability) of every period whose past holds both outcomes.

    ``sizes`` gives each period's (rows, buyers).  One logistic model per
    period is fitted on all earlier rows, on the logarithms of the features,
    whose counts are heavy-tailed.  None if no period has such a past.
    """
    logs = [f"_log_{c}" for c in features]
    data = stable_layout(table.withColumns({f"_log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0))) for c in features}))
    scored = []
    for period in sorted(sizes):
        rows, buyers = (sum(sizes[p][k] for p in sizes if p < period) for k in (0, 1))
        if 0 < buyers < rows:
            model = Pipeline(stages=[
                VectorAssembler(inputCols=logs, outputCol="_x"),
                LogisticRegression(featuresCol="_x", labelCol="converted", regParam=1.0 / rows, maxIter=100),
            ]).fit(data.where(F.col("period") < period))
            scored.append(positive_probability(model.transform(data.where(F.col("period") == period)))
                          .select("period", "id", "converted", "probability"))
    return reduce(DataFrame.unionByName, scored) if scored else None
