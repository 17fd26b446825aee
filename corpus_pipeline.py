"""Prepare training text: from raw documents to token ids in five stages.

Each stage reads what the one before it kept.  ``run`` writes every stage's result as
Parquet below the shared folder and goes on from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import jobs
from ledgerloom.llm.contamination import contamination
from ledgerloom.llm.language import identify_language
from ledgerloom.llm.near_duplicates import near_duplicate_classes
from ledgerloom.llm.pieces import encode_pieces
from ledgerloom.llm.repeated_passages import remove_repeated_passages
from ledgerloom.llm.store import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents whose language cannot be told; fill in a missing ``lang``."""
    rows = docs.select(F.struct("*").alias("doc"))
    found = identify_language(rows, jobs.learned_languages(docs), id_col="doc", text_col="doc.text").where("NOT rejected")
    return found.select(F.col("doc_id").withField("lang", F.coalesce("doc_id.lang", "lang_pred")).alias("doc")).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the first document of every class of near duplicates, once if its row is repeated."""
    later = near_duplicate_classes(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go.  Null texts become empty."""
    named = docs.where("doc_id IS NOT NULL")
    left = remove_repeated_passages(named, whole_characters=True).where("n_removed < n_bytes OR n_bytes = 0")
    text = left.select("doc_id", F.col("kept").cast("string").alias("text"))
    # One row of the short columns per id, so that a repeated row meets its text once.
    cut = text.join(named.drop("text").dropDuplicates(["doc_id"]), "doc_id")
    cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = contamination(docs, jobs.table(spark, location, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Piece ids of every remaining document, with its language and source."""
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("doc"), "text")
    ids = encode_pieces(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), id_col="doc")
    return ids.select("doc_id.*", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a location."""
    docs = jobs.table(spark, location, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, location))
    return docs
