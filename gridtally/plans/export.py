"""Export the fact history partitioned by month, so consumers can read one month without a full scan."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, last_day, lit
from pyspark.sql.types import StructType

from gridtally.filesystems import Folder
from gridtally.functions.dates import month_start
from gridtally.schemas import AMOUNT, FACT_SCHEMA

MANIFEST_SCHEMA = f"month date, fact_rows bigint, respondents bigint, first_period date, last_period date, amount_total {AMOUNT}"

# The partition name that Spark and Hive use for null values.
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


class MonthlyExport:
    """A plain Parquet export with one ``data/month=YYYY-MM-DD`` partition per month and a ``manifest``.

    Output is written to hidden staging folders and then swapped in, so a failed export leaves the old one intact.
    Replaced output is moved to a hidden ``_replaced-*`` folder, which a retention job may remove.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)

    def write(self, facts: DataFrame) -> None:
        """Export all facts, overwriting any previous export. The manifest is computed from the written files."""
        staging_dir = _hidden_name("staged")
        month = month_start("period")
        partitioned = (
            _to_export_schema(facts)
            .withColumn("month", month)
            .hint("rebalance", "month")
        )
        partitioned.write.partitionBy("month").parquet(f"{self.path}/{staging_dir}")
        self._publish(
            staging_dir, "data", compute_control_totals(self._read(staging_dir))
        )

    def rewrite_month(self, facts: DataFrame, month: date | None) -> None:
        """Overwrite only the partition starting on ``month``, or the null partition if ``month`` is None."""
        staging_dir = _hidden_name("staged")
        target_dir = _month_folder(month)
        period = col("period")
        in_month = (
            period.isNull()
            if month is None
            else period.between(month, last_day(lit(month)))
        )
        _to_export_schema(facts).filter(in_month).hint("rebalance").write.parquet(
            f"{self.path}/{staging_dir}"
        )
        written = self._read(staging_dir)
        manifest = (
            self.manifest()
            .filter(~col("month").eqNullSafe(month))
            .unionByName(compute_control_totals(written))
        )
        self._publish(None if written.isEmpty() else staging_dir, target_dir, manifest)

    def read_month(self, month: date | None) -> DataFrame:
        return self._read(_month_folder(month))

    def manifest(self) -> DataFrame:
        return self._read("manifest", MANIFEST_SCHEMA)

    def _read(self, name: str, schema: str = FACT_SCHEMA) -> DataFrame:
        if not self._folder.exists(name):
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{self.path}/{name}")
        )

    def _publish(
        self, staging_dir: str | None, target_dir: str, control_totals: DataFrame
    ) -> None:
        manifest_dir = _hidden_name("staged")
        control_totals.hint("rebalance").write.parquet(f"{self.path}/{manifest_dir}")
        for staged, name in ((staging_dir, target_dir), (manifest_dir, "manifest")):
            if self._folder.exists(name):
                self._move(name, _hidden_name("replaced"))
            if staged:
                self._move(staged, name)

    def _move(self, name: str, new_name: str) -> None:
        Folder(self.spark, f"{self.path}/{new_name}".rpartition("/")[0]).create()
        if not self._folder.rename(name, new_name):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Return one ``MANIFEST_SCHEMA`` row per month. ``amount_total`` mixes units and is only for reconciliation."""
    return facts.groupBy(month_start("period").alias("month")).agg(
        count("*").alias("fact_rows"),
        count_distinct("respondent_code").alias("respondents"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.sum("amount_generated").alias("amount_total"),
    )


def _to_export_schema(facts: DataFrame) -> DataFrame:
    return facts.to(StructType.fromDDL(FACT_SCHEMA))


def _month_folder(month: date | None) -> str:
    if month is not None and month.day != 1:
        raise ValueError(f"a month is named by its first day, not by {month}")
    return f"data/month={month or _NO_MONTH}"


def _hidden_name(prefix: str) -> str:
    return f"_{prefix}-{uuid.uuid4().hex}"
