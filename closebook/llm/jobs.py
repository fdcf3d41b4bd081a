"""The text operators applied to the tables of a folder, one row per document.

Every job takes ``(spark, tables_dir)`` and reads ``<tables_dir>/documents.parquet`` and the
tables named in its docstring. Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import (host_rules, languages, leaks, length_histogram, licenses, line_dedup, near_duplicates, pieces,
                           resampling, token_files, toxicity)
from closebook.llm.encoders import WordEncoder
from closebook.session import new_workspace
from closebook.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", *columns)


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def target_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that ``labels`` calls good and not toxic."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def toxic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that ``labels`` calls toxic (1) or clean (0)."""
    return read_table(spark, tables_dir, "labels").select("doc_id", "toxic")


def resampled_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles those labelled good, how toxic it is, and whether it is kept for both."""
    docs = _documents(spark, tables_dir)
    judged = resampling.fit_resampler(docs, target_ids(spark, tables_dir)).judge(docs)
    judged = toxicity.fit_toxicity(docs, toxic_labels(spark, tables_dir)).judge(judged)
    return judged.withColumn("kept", F.expr("kept AND NOT toxic")).drop("text", "toxic")


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base quality measures of each document and whether it and its source are good enough to keep."""
    return host_rules.judge_documents(_documents(spark, tables_dir, "source"))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, those dropped because many documents share them, and a digest of the rest."""
    cut = line_dedup.drop_common_lines(_documents(spark, tables_dir))
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return cut.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside passages of the ``benchmark`` table, and the items they come from."""
    marked = leaks.find_leaks(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir))


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    encoder = pieces.PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    decoded = pieces.decode_pieces(pieces.encode_pieces(_documents(spark, tables_dir), encoder), encoder)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents, and where they begin."""
    return licenses.find_notices(_documents(spark, tables_dir), licenses.notices(spark))


def token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and locate and check each document's ids."""
    path = f"{new_workspace(spark, 'tokens')}/documents"
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    token_files.write_tokens(token_files.encode_documents(_documents(spark, tables_dir), encoder), path)
    checked = token_files.add_checksum(token_files.read_tokens(spark, path))
    return checked.select("doc_id", "start", "n_tokens", "ids_crc32")


def context_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that remain at every length that occurs and at the usual context limits."""
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    return length_histogram.corpus_histogram(_documents(spark, tables_dir), encoder, limits=length_histogram.USUAL_LIMITS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter whose labels were not used, on which accuracy can be measured.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _documents(spark, tables_dir, "lang").withColumn("held_out", held_out)
    return languages.fit_languages(docs.where(~held_out)).predict(docs).select("doc_id", "held_out", "lang_pred", "score")
