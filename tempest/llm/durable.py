"""Intermediate results that outlive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.session import ensure_checkpoint_dir, scratch_path


def _prepare(spark: SparkSession) -> None:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    ensure_checkpoint_dir(spark, f"{warehouse}/_checkpoints")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    _prepare(df.sparkSession)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run below the shared checkpoint folder."""
    _prepare(spark)
    return scratch_path(spark, name)
