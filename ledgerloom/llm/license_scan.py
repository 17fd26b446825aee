"""Find licence statements by diagonal voting.

Every run of three words of a text is looked up among the runs of known
statements.  Hits of one statement at the same offset lie on one diagonal;
neighbouring diagonals, apart by a few inserted or missing words, are merged into a
span, which counts if it holds enough of the statement's runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that stand for a licence or a reservation wherever their words follow each other.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Opening or characteristic statements of common licences.
STATEMENTS = {
    "apache-2.0": "licensed under the apache license version 2.0",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files to deal in the software without restriction",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "cc": "this work is licensed under a creative commons attribution",
}

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MERGED_SHIFT = 3  # words by which neighbouring diagonals of one span may differ


def _grams(text: str, short: Column) -> Column:
    """Hash of the three words from each word on; the two-word phrase ``short`` is a run by itself."""
    words = F.array_remove(F.split(F.lower(F.col(text)), NO_WORD, -1), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    size = F.greatest(F.length(text), F.lit(1))
    pairs = F.zip_with(hashes, F.slice(hashes, 2, size), lambda a, b: F.xxhash64(a, b))
    return F.zip_with(pairs, F.slice(hashes, 3, size), lambda ab, c: F.when(ab == short, ab).otherwise(F.xxhash64(ab, c)))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", statements: dict[str, str] | None = None,
                  min_share: float = 0.7) -> DataFrame:
    """Places of phrases and statements: ``doc_id, label, is_phrase, first_word, last_word, share``.

    A phrase counts where all its words follow each other, a statement where at least
    ``min_share`` of its three-word runs do, in order up to small shifts.  Words are counted from 0.
    Null and empty texts have none; rows with a null id are left out; rows that repeat an id and text
    give their places once.
    """
    spark = docs.sparkSession
    known = [(label, True, text) for label, text in PHRASES.items()]
    known += [(label, False, text) for label, text in (STATEMENTS if statements is None else statements).items()]
    short = F.xxhash64(F.xxhash64(F.lit("cc")), F.xxhash64(F.lit("by")))
    templates = (spark.createDataFrame(known, "label string, is_phrase boolean, text string")
                 .select("label", "is_phrase", F.size(F.array_remove(F.split("text", NO_WORD, -1), "")).alias("length"),
                         F.posexplode(_grams("text", short)).alias("place", "gram"))
                 .withColumn("runs", F.greatest(F.col("length") - 2, F.lit(1))).where("place < runs"))
    runs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "doc_id", F.posexplode(_grams("text", short)).alias("word", "gram"))
    # The templates are the constants above or a caller's list of statements: a few hundred rows.
    votes = runs.join(F.broadcast(templates), "gram").withColumn("diagonal", F.col("word") - F.col("place"))
    diagonals = votes.groupBy("doc_id", "label", "is_phrase", "length", "runs", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("word").alias("low"), F.max("word").alias("high"))
    along = Window.partitionBy("doc_id", "label", "is_phrase").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -(10**9)).over(along) > MERGED_SHIFT)
    spans = (diagonals.withColumn("new", apart.cast("int")).withColumn("span", F.sum("new").over(along))
             .groupBy("doc_id", "label", "is_phrase", "length", "runs", "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"),
                  F.min("low").alias("first_word"), F.max("high").alias("high")))
    return spans.withColumn("share", F.col("held") / F.col("runs")).where(F.col("is_phrase") | (F.col("share") >= min_share)).select(
        "doc_id", "label", "is_phrase", "first_word", (F.col("high") + F.least(F.col("length"), F.lit(3)) - 1).alias("last_word"), "share")


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every text: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts places of phrases, ``first_word`` and ``last_word`` are their smallest and largest
    start, ``base_labels`` their labels; ``labels`` adds those of statements.  ``score`` is the largest share
    of a phrase or statement that was found, 0 without any.
    """
    spans = license_spans(docs, id_col, text_col)
    start = F.when(F.col("is_phrase"), F.col("first_word")).cast("long")
    found = spans.groupBy("doc_id").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(F.col("is_phrase"), F.col("label"))))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set("label"))).alias("labels"), F.max("share").alias("score"))
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    return (docs.select(F.col(id_col).alias("doc_id"), words.cast("long").alias("n_words")).join(found, "doc_id", "left")
            .fillna(0, ["n_base"]).fillna("", ["base_labels", "labels"]).fillna(0.0, ["score"]))
