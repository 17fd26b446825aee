"""The text operators applied to the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a location."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import contamination
from .language import identify_language, language_samples
from .license_scan import license_labels
from .main_text import main_text
from .near_duplicates import near_duplicate_classes
from .pieces import decode_pieces, encode_pieces
from .quality import quality_verdicts
from .repeated_lines import drop_repeated_lines
from .repeated_passages import remove_repeated_passages
from .token_files import read_token_files, write_token_files
from .toxicity import fit_severity, grade_severity, training_labels


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Words of each document that lie in a benchmark passage, with a digest of the items found."""
    found = contamination(table(spark, location, "documents"), table(spark, location, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate class and number of links of every document: five-word shingles, similarity 0.8."""
    return near_duplicate_classes(table(spark, location, "documents"))


def _held_out() -> Column:
    """A fixed quarter of the documents, by their id, that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from the languages given for three quarters of them."""
    docs = table(spark, location, "documents")
    found = identify_language(docs, learned_languages(docs))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def learned_languages(docs: DataFrame) -> dict[str, bytes]:
    return language_samples(docs.where(~_held_out()))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Bytes of every document that repeat a 50-byte string of an earlier one, and a digest of the rest."""
    left = remove_repeated_passages(table(spark, location, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines of every document that at least five documents hold, and a digest of the text without them."""
    left = drop_repeated_lines(table(spark, location, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def license_statements(spark: SparkSession, location: str) -> DataFrame:
    """Licence phrases and statements found in every document."""
    return license_labels(table(spark, location, "documents"))


def quality(spark: SparkSession, location: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_verdicts(table(spark, location, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxic_severity(spark: SparkSession, location: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = table(spark, location, "documents")
    chosen = training_labels(table(spark, location, "labels"))  # at most 6,000 rows
    return grade_severity(docs, fit_severity(docs.join(F.broadcast(chosen), "doc_id")))


def token_files(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored_ids = read_token_files(write_token_files(table(spark, location, "documents"), path))
    return stored_ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_pieces(spark: SparkSession, location: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and a checksum of the text they decode to."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(table(spark, location, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.length("text").cast("long").alias("n_chars"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = table(spark, location, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return main_text(pages, id_col="page").select("page_id.*", "text", F.length("text").cast("long").alias("n_chars"))
