"""Stream sources and idempotent micro-batch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import _fs, workspace
from ..sources.tables import SCHEMAS


def stream_table(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` landing in ``location`` (``name.parquet`` or ``name-*.parquet``)."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(location)


def stream_dir(spark: SparkSession, location: str, name: str) -> str:
    return f"{workspace(spark, location)}/streams/{name}"


class BatchLog:
    """A table written one micro-batch at a time under ``batch=<id>``.

    Writing a batch replaces that batch's folder, so replaying a batch after a
    failure gives the same table.  Readers can restrict to batches before a
    given one, which is how a batch sees the state left by its predecessors.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def written(self, batch_id: int) -> bool:
        fs, p = _fs(self.spark, f"{self.path}/batch={batch_id}/_SUCCESS")
        return bool(fs.exists(p))

    def batches(self) -> list[int]:
        """Ids of the batches written completely."""
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        ids = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("batch=") and self.written(int(name.split("=", 1)[1])):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def read(self, before: int | None = None) -> DataFrame:
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return self.spark.createDataFrame([], f"{self.schema}, batch bigint")
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        return df if before is None else df.filter(F.col("batch") < before)


def run_available(query_builder, checkpoint: str):
    """Start a stream over everything available now and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
