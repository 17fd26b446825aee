"""Writers of marts and history tables.

* A current-state mart is replaced as a whole: the new rows are written to a
  staging folder, their key is checked for repeats on the written files, and
  only then is the folder renamed to a new version.  Readers take the newest
  complete version, so a failed or running refresh is never visible.
* A history table keeps the rows of every run beside a log of the builds each run
  wrote.  A build's rows are those of its newest run, so a rerun replaces exactly its
  own builds, also where it now finds nothing, and a run that failed is never seen.
* An append-if-absent table keeps the first row written for each key.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

VERSION_PREFIX = "version="

# Layout version of the workspace folders; a change of table layouts moves to a
# new folder instead of reading state written in an older layout.
WORKSPACE_LAYOUT = "layout-3"


class DuplicateKeyError(RuntimeError):
    """A refresh produced two rows with the same key; the previous mart stays."""


def workspace(spark: SparkSession, location: str) -> str:
    """Folder for the marts derived from the inputs at ``location``.

    It lives under the shared checkpoint folder and is keyed by the input location,
    so marts built from different inputs never mix.
    """
    digest = hashlib.sha1(location.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/ledgerloom/{WORKSPACE_LAYOUT}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and status.isDirectory():
            names.append(name)
    return sorted(names)


def read_mart(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Newest published version of a mart, or None when none exists."""
    versions = _versions(spark, path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/{versions[-1]}")


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    return df.groupBy(*key).count().filter(F.col("count") > 1)


def stage_mart(df: DataFrame, path: str, key: list[str] | None) -> DataFrame:
    """Write a new version of the mart at ``path`` that readers do not see; fail on a repeated key."""
    spark = df.sparkSession
    staging = f"{path}/_staging-{_token()}"
    df.write.mode("errorifexists").parquet(staging)
    written = spark.read.parquet(staging)
    if key and duplicate_keys(written.select(*key), key).limit(1).count() > 0:
        fs, p = _fs(spark, staging)
        fs.delete(p, True)
        raise DuplicateKeyError(f"repeated key {key} in refresh of {path}")
    return written


def publish_mart(staged: DataFrame, path: str) -> DataFrame:
    """Make a staged version the newest one."""
    spark = staged.sparkSession
    staging = staged.inputFiles()[0].rsplit("/", 1)[0]
    target = f"{path}/{VERSION_PREFIX}{staging.rsplit('_staging-', 1)[1]}"
    fs, p = _fs(spark, staging)
    if not fs.rename(p, _fs(spark, target)[1]):
        raise RuntimeError(f"could not publish {target}")
    return spark.read.schema(staged.schema).parquet(target)


def refresh_mart(df: DataFrame, path: str, key: list[str] | None) -> DataFrame:
    """Replace the mart at ``path`` by ``df`` as one new version; fail on a repeated key."""
    return publish_mart(stage_mart(df, path, key), path)


def _token() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def stage_builds(df: DataFrame, path: str, partition: str = "build_time") -> str:
    """Write the builds in ``df`` to a history table without publishing them; returns the run's name."""
    run = _token()
    df.withColumn("run", F.lit(run)).hint("rebalance", partition).write.mode("append").partitionBy("run", partition) \
        .parquet(f"{path}/rows")
    return run


def publish_builds(builds: DataFrame, path: str, run: str) -> None:
    """Let a staged run replace ``builds``, the build times it covered, with or without rows."""
    builds.distinct().withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{path}/runs")


def append_builds(df: DataFrame, path: str, builds: DataFrame, partition: str = "build_time") -> DataFrame:
    """Replace ``builds`` of a history table by the rows of ``df`` and return these as stored."""
    run = stage_builds(df, path, partition)
    publish_builds(builds.select(partition), path, run)
    return read_run(df, path, run)


def read_run(like: DataFrame, path: str, run: str) -> DataFrame:
    """Rows that one run wrote, with the columns of ``like``."""
    spark = like.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    fs, p = _fs(spark, f"{path}/rows/run={run}")
    if not fs.exists(p):  # no build had rows
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/rows/run={run}").select(like.columns)


def read_history(spark: SparkSession, path: str, schema: str, partition: str = "build_time") -> DataFrame | None:
    """Every build of a history table as its newest run wrote it, or None without any run."""
    fs, p = _fs(spark, f"{path}/runs")
    if not fs.exists(p):
        return None
    newest = spark.read.parquet(f"{path}/runs").groupBy(partition).agg(F.max("run").alias("run"))
    fs, p = _fs(spark, f"{path}/rows")
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, run string").parquet(f"{path}/rows")
    return rows.join(newest, [partition, "run"]).select([f.name for f in rows.schema.fields if f.name != "run"])


def logged_builds(spark: SparkSession, path: str, partition: str = "build_time") -> DataFrame:
    """Build times that some run of a history table covered, with or without rows."""
    fs, p = _fs(spark, f"{path}/runs")
    if not fs.exists(p):
        return spark.createDataFrame([], f"{partition} timestamp")
    return spark.read.parquet(f"{path}/runs").select(partition).distinct()


def read_builds(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    return spark.read.schema(schema).parquet(path)


def append_new(spark: SparkSession, batch: DataFrame, path: str, key: list[str], schema: str) -> DataFrame:
    """Append rows of ``batch`` whose key is absent from the table at ``path``; return the table.

    ``batch`` must already hold one row per key (the first to land).  Rows are
    staged and checked before they are appended, so a rerun of the same batch
    adds nothing.
    """
    existing = read_builds(spark, path, schema)
    new = batch if existing is None else batch.join(existing.select(*key), key, "left_anti")
    token = _token()
    staging = f"{path}_staging-{token}"
    new.write.mode("errorifexists").parquet(staging)
    spark.read.parquet(staging).write.mode("append").parquet(path)
    fs, p = _fs(spark, staging)
    fs.delete(p, True)
    return spark.read.schema(schema).parquet(path)


def mark_for_recheck(accounts: DataFrame, pools: DataFrame) -> DataFrame:
    """Account check table with ``last_check_time`` nulled for each polled pool."""
    polled = pools.select(F.col("address").alias("_pool")).distinct()
    out = accounts.join(polled, accounts.address == polled._pool, "left")
    return out.select("address", F.when(F.col("_pool").isNull(), F.col("last_check_time"))
                      .alias("last_check_time"))
