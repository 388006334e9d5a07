"""Declared schemas of the marketplace extracts and a lazy table reader.

Every table is read with an explicit schema, so a file whose column types
drifted fails instead of changing them (a missing column reads as NULL), and
Parquet column pruning and predicate pushdown apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _TS = (T.LongType(), T.IntegerType(), T.DoubleType(),
                       T.StringType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Names of the 16 metric columns of a nightly snapshot, in stored order.
METRIC_COLUMNS = [
    "attach_count", "service_average", "instock_service", "instock_product",
    "instock_deliverspeed", "win", "price", "tender", "se_tender", "bidconcern",
    "se_bidconcern", "login", "se_login", "integrity", "contract_rate",
    "instock_honesty",
]

SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("id", _L), ("name", _S), ("province", _S), ("type", _I), ("fund", _D),
        ("state", _I), ("is_mvp", _I), ("regchecktime", _S), ("createtime", _S)),
    "account_metrics": _schema(
        ("supplier_id", _L), ("attach_count", _L), ("service_average", _D),
        ("instock_service", _D), ("instock_product", _D),
        ("instock_deliverspeed", _D), ("win", _L), ("price", _D), ("tender", _L),
        ("se_tender", _L), ("bidconcern", _L), ("se_bidconcern", _L),
        ("login", _L), ("se_login", _L), ("integrity", _L),
        ("contract_rate", _D), ("instock_honesty", _D), ("updated_at", _TS)),
    "users": _schema(("id", _L), ("company_id", _L)),
    "operator_log": _schema(
        ("log_id", _L), ("user_id", _L), ("operator_type", _I),
        ("created_at", _TS), ("received_at", _TS)),
    "bids": _schema(
        ("bid_id", _L), ("supplier_id", _L), ("tendertime", _TS), ("iswin", _I)),
    "name_lists": _schema(("list_name", _S), ("name", _S)),
    "sent_lists": _schema(
        ("period", _I), ("name", _S), ("province", _S), ("probability", _D)),
    "member_signups": _schema(("period", _I), ("name", _S), ("paid_at", _TS)),
    "watchlist": _schema(("id", _L)),
    "credit_applicants": _schema(
        ("row_id", _L), ("target", _I), ("revolving_util", _D), ("age", _L),
        ("late_30_59", _L), ("debt_ratio", _D), ("monthly_income", _D),
        ("open_lines", _L), ("late_90", _L), ("real_estate_loans", _L),
        ("late_60_89", _L), ("dependents", _L)),
}

TABLE_NAMES = list(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of one table under a folder of Parquet extracts."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the extracts under one folder: ``Tables(spark, root).accounts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
