"""Find which columns refer to which others from their values alone, and the rows whose reference leads nowhere."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = {"int": "number", "bigint": "number", "string": "text"}
LONG_TEXT = 64  # longer texts are compared by their SHA-256


def compared_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """Table, column and kind of every column of whole numbers or text."""
    return [(name, f.name, KINDS[f.dataType.simpleString()]) for name, table in tables.items()
            for f in table.schema.fields if f.dataType.simpleString() in KINDS]


def _entries(table: DataFrame, name: str, columns: list[tuple[str, str, str]], wanted: set[int]) -> Column:
    """Number and value of each wanted column of a row."""
    def value(column: str, kind: str) -> Column:
        text = F.col(column).cast("string")
        return text if kind == "number" else F.when(F.length(text) > LONG_TEXT, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)

    return F.inline(F.array(*[F.struct(F.lit(k).alias("column"), F.lit(kind).alias("kind"), value(column, kind).alias("value"))
                              for k, (of, column, kind) in enumerate(columns) if of == name and k in wanted]))


def value_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct value with the columns that hold it and how often: ``kind, value, held``.

    Repeats are counted within each column first, so a value has one entry per column.
    """
    columns = compared_columns(tables)
    listed = [table.select(_entries(table, name, columns, set(range(len(columns)))))
              for name, table in tables.items() if any(name == of for of, _, _ in columns)]
    counts = reduce(DataFrame.unionAll, listed).filter("value IS NOT NULL").groupBy("kind", "value", "column").agg(F.count("*").alias("rows"))
    return counts.groupBy("kind", "value").agg(F.sort_array(F.collect_list(F.struct("column", "rows"))).alias("held"))


def column_references(values: DataFrame, columns: list[tuple[str, str, str]], min_share: float) -> DataFrame:
    """Pairs of columns where at least ``min_share`` of the distinct values of the first occur in the second.

    Values held by the same set of columns are counted together; pairs are formed from these counts only.
    """
    sets = values.select("kind", F.col("held.column").alias("holders"), F.inline("held")) \
        .groupBy("kind", "holders", "column").agg(F.count("*").alias("n"), F.sum("rows").alias("rows"))
    of_kind = F.create_map(*[part for kind in ("number", "text") for part in (
        F.lit(kind), F.array(*[F.lit(k) for k, c in enumerate(columns) if c[2] == kind]).cast("array<int>"))])
    missing = ~F.array_contains("holders", F.col("other"))
    return sets.withColumn("other", F.explode(of_kind[F.col("kind")])).filter("column <> other").groupBy("column", "other").agg(
        F.sum("n").alias("distinct_values"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing_values"),
        F.sum(F.when(missing, F.col("rows")).otherwise(0)).alias("broken_rows")) \
        .filter((F.col("distinct_values") - F.col("missing_values")) / F.col("distinct_values") >= min_share)


def named(pairs: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Names in place of the column numbers ``column`` and ``other``."""
    def name(part: int, of: str) -> Column:
        return F.element_at(F.array(*[F.lit(c[part]) for c in columns]), F.col(of) + 1)

    return pairs.select(name(0, "column").alias("from_table"), name(1, "column").alias("from_column"), name(0, "other").alias("to_table"),
                        name(1, "other").alias("to_column"), *[c for c in pairs.columns if c not in ("column", "other")])


def broken_rows(tables: dict[str, DataFrame], values: DataFrame, pairs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows, as JSON, that hold a value missing from the column they refer to: ``column, other, row``.

    ``pairs`` is the result of ``column_references``; only its columns are searched.
    """
    columns = compared_columns(tables)
    broken = pairs.filter("missing_values > 0").select("column", "other")
    wanted = {r.column for r in broken.select("column").distinct().collect()}  # at most the number of columns
    missing = store(values.select("value", F.col("held.column").alias("holders"), F.explode("held.column").alias("column"))
                    .join(broken, "column").filter(~F.array_contains("holders", F.col("other"))).select("column", "other", "value"))
    found = [table.select(F.to_json(F.struct(*table.columns)).alias("row"), _entries(table, name, columns, wanted))
             .join(missing, ["column", "value"]).select("column", "other", "row")
             for name, table in tables.items() if any(columns[k][0] == name for k in wanted)]
    return reduce(DataFrame.unionAll, found) if found else missing.withColumnRenamed("value", "row")
