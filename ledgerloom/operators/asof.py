"""As-of joins: the newest value before a given time, however old it is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_before(asked: DataFrame, known: DataFrame, key: str, at: str, tie: str, value: str,
                  store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``asked`` with the newest ``value`` that ``known`` has for their ``key`` strictly before ``at``.

    Among values of the same time the greatest ``tie`` counts; without an earlier value the result is null.
    ``asked`` must not have the column ``value``.

    Questions and values are sorted together into ranges of key and time, so a frequent key spreads over
    several ranges.  Each range carries its newest value forward and hands it on to the next ranges
    of the key; what is handed on is one row per range and key.  ``store`` writes a table and returns it.
    """
    question = F.struct(*[F.col(c) for c in asked.columns])
    questions = asked.select(F.col(key).alias("key"), F.col(at).alias("at"), F.lit(0).alias("is_known"),
                             F.lit(None).cast(known.schema[tie].dataType).alias("tie"), question.alias("row"),
                             F.lit(None).cast(known.schema[value].dataType).alias("value"))
    values = known.select(F.col(key), F.col(at), F.lit(1), F.col(tie), F.lit(None).cast(questions.schema["row"].dataType), F.col(value))
    order = ["at", "is_known", "tie"]  # at the same time, questions come first
    ranges = store(questions.union(values).repartitionByRange("key", "at").withColumn("range", F.spark_partition_id()))
    within = Window.partitionBy("range", "key").orderBy(*order)
    newest = F.last("value", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))
    last = ranges.filter("is_known = 1").groupBy("range", "key").agg(F.max_by("value", F.struct("at", "tie")).alias("value"))
    spans = ranges.select("range", "key").distinct().join(last, ["range", "key"], "left")
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = spans.select("range", "key", F.last("value", ignorenulls=True).over(before).alias("handed"))
    answers = ranges.withColumn("value", newest).filter("is_known = 0").join(handed, ["range", "key"], "left")
    return answers.select("row.*", F.coalesce("value", "handed").alias(value))
