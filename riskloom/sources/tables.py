"""Declared schemas of the raw credit tables and typed readers.

Reading with a declared schema means a delivery with a drifted or missing
column fails loudly (or is cast) instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _DT, _B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                                T.TimestampNTZType(), T.DateType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("product_code", _S), ("product_name", _S), ("min_amount", _D),
                        ("max_amount", _D), ("terms", T.ArrayType(_I)), ("annual_rate", _D),
                        ("grace_days", _I), ("active", _B)),
    "borrowers": _schema(("customer_id", _L), ("birth_date", _DT), ("gender", _S), ("city", _S),
                         ("province", _S), ("education", _S), ("marital_status", _S),
                         ("dependents", _I), ("employer_sector", _S), ("created_at", _TS)),
    "applications": _schema(("app_id", _L), ("customer_id", _L), ("submitted_at", _TS),
                            ("received_at", _TS), ("product_code", _S), ("channel", _S),
                            ("amount", _D), ("term_months", _I), ("income", _D),
                            ("employment_years", _I), ("housing", _S), ("inquiries_6m", _I),
                            ("bureau_score", _I), ("debt_to_income", _D), ("purpose", _S),
                            ("documents", T.ArrayType(_S)), ("decision", _S)),
    "loans": _schema(("loan_id", _L), ("app_id", _L), ("customer_id", _L), ("product_code", _S),
                     ("open_date", _DT), ("principal_cents", _L), ("term_months", _I),
                     ("annual_rate", _D), ("status", _S), ("closed_date", _DT), ("branch_code", _S)),
    "installments": _schema(("loan_id", _L), ("term", _I), ("due_date", _DT), ("due_cents", _L),
                            ("interest_cents", _L)),
    "payments": _schema(("payment_id", _L), ("loan_id", _L), ("paid_at", _TS), ("received_at", _TS),
                        ("amount_cents", _L), ("method", _S), ("status", _S), ("reverses_id", _L)),
    "collection_actions": _schema(("action_id", _L), ("loan_id", _L), ("agent_id", _I),
                                  ("action_at", _TS), ("action_type", _S), ("outcome", _S),
                                  ("promise_cents", _L), ("promise_date", _DT), ("note", _S)),
    "bureau_events": _schema(("event_id", _L), ("customer_id", _L), ("event_at", _TS),
                             ("reported_at", _TS), ("event_type", _S), ("lender", _S),
                             ("amount", _D), ("days_late", _I), ("source", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw table from ``data_dir``; with ``declared`` its schema is fixed."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
