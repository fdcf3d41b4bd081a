"""From raw documents to token ids: the text operators applied one after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, in the columns of
``docs``; the last adds token ids. ``run`` writes every stage's result to the cluster's shared
folder, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import jobs, leaks, line_dedup, near_duplicates, pieces, resampling, toxicity
from closebook.llm.columns import stored
from closebook.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents unlike those labelled good, and toxic ones."""
    alike = resampling.fit_resampler(docs, jobs.target_ids(spark, tables_dir)).select(docs)
    return toxicity.fit_toxicity(docs, jobs.toxic_labels(spark, tables_dir)).select(alike)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that many documents share, and correct the length."""
    cut = line_dedup.drop_common_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return leaks.drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def tokenized_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return pieces.encode_pieces(docs, pieces.PieceEncoder(jobs.tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("sentencepiece encoding", tokenized_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
