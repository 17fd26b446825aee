"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """Path of a folder below the shared one that no other run uses."""
    return f"{shared_dir(spark)}/ledgerloom/{kind}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet and go on from the files, which outlive any executor."""
    path = new_folder(df.sparkSession, "intermediate")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
