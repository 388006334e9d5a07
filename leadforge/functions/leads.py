"""Column helpers for lead lists: stand-in scores and regional routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four provinces of the Yangtze River Delta, served by their own call team.
YANGTZE_DELTA = ["上海市", "江苏省", "浙江省", "安徽省"]

# Blank feedback columns that callers fill in on a call sheet.
FEEDBACK_COLUMNS = [
    "contact", "phone", "willing_to_buy", "reason", "finally_joined",
    "operating_normally", "unfulfilled_award", "payment_arrears", "remarks",
]


def stand_in_score(id_col: Column, multiplier: int = 7919) -> Column:
    """A fixed pseudo score in [0, 1): ``((id * multiplier) mod 1000) / 1000``.

    Lets ranking, quota and routing logic be tested exactly without a model.
    """
    return ((id_col * F.lit(multiplier)) % F.lit(1000)) / F.lit(1000.0)


def region_group(province: Column) -> Column:
    """'yangtze_delta' for an exact delta province, otherwise 'other'."""
    return F.when(province.isin(YANGTZE_DELTA), F.lit("yangtze_delta")).otherwise(F.lit("other"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that it cannot poison aggregates."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
