"""Shared wiring of the raw tables into the standard modelling inputs.

Every job below reads its raw tables from one folder through
:class:`Portfolio`, which builds the common derived frames lazily: the
distinct payment ledger, loan performance labels and the application
modelling sample.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.delinquency import label_performance
from riskloom.operators.ledger import as_date, distinct_payments
from riskloom.operators.prepare import application_features, assign_parts
from riskloom.session import checkpoint_root
from riskloom.sources.tables import Tables

AS_OF = "2024-12-31"
OOT_FROM = "2024-01-01"
TEST_SHARE = 0.3
MODEL_DECISIONS = ("approve", "decline", "cancelled")


class Portfolio:
    """The raw tables of one folder plus the derived frames most jobs need.

    ``applications`` takes the place of the delivered ones, for jobs that clean them first.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                 oot_from: str = OOT_FROM, test_share: float = TEST_SHARE, applications: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.oot_from = oot_from
        self.test_share = test_share
        self.t = Tables(spark, data_dir)
        self.applications = self.t.applications if applications is None else applications

    @cached_property
    def ledger(self) -> DataFrame:
        """Distinct payments paid on or before ``as_of``."""
        return distinct_payments(self.t.payments, as_of=self.as_of)

    @cached_property
    def labels(self) -> DataFrame:
        """12-month performance label per loan."""
        return label_performance(self.t.loans, self.t.installments, self.ledger, self.as_of)

    @cached_property
    def features(self) -> DataFrame:
        """Model features of every distinct application, any date and decision."""
        return application_features(self.applications, self.t.borrowers)

    @cached_property
    def sample(self) -> DataFrame:
        """One row per distinct application with features, label, ``oot`` and ``part``."""
        feats = self.features.filter(F.col("decision").isin(*MODEL_DECISIONS))
        labels = self.labels.select("app_id", F.col("bad").alias("_loan_bad"))
        joined = feats.join(labels, "app_id", "left")
        bad = F.when(F.col("decision") == "approve", F.col("_loan_bad")).cast("int")
        out = joined.withColumn("bad", bad).drop("_loan_bad")
        return self.materialize(assign_parts(out, self.oot_from, self.test_share))

    @cached_property
    def labelled(self) -> DataFrame:
        """Sample rows with a good or bad label."""
        return self.sample.filter(F.col("bad").isNotNull())

    @cached_property
    def training(self) -> DataFrame:
        """Labelled rows submitted before the out-of-time period (train and test parts)."""
        return self.labelled.filter(F.col("submitted_at") < F.lit(as_date(self.oot_from)).cast("timestamp_ntz"))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the session's checkpoint folder and read it back.

        Many fitting steps reuse the sample; a reliable checkpoint computes
        it once, cuts the lineage (so a lost executor does not replay the
        settlement of every loan) and lives on the shared checkpoint storage.
        """
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def before_oot(self, df: DataFrame, col: str = "submitted_at") -> DataFrame:
        return df.filter(F.col(col) < F.lit(as_date(self.oot_from)).cast("timestamp_ntz"))
